WITH typed AS (
    SELECT *, count(*) OVER (PARTITION BY use_chip) AS channel_rows,
        list_distinct([nullif(trim(piece, ' '), '') FOR piece IN string_split(errors, ',')]) AS types
    FROM clean_transactions
)
SELECT error_type, use_chip AS channel,
    count(*) AS transaction_count,
    count(*) FILTER (len(types) = 1) AS sole_count,
    count(DISTINCT merchant_id) AS merchant_count,
    ifnull(sum(amount), 0)::DECIMAL(28, 2) AS net_amount,
    (100000 * transaction_count // channel_rows * 0.001)::DECIMAL(18, 2) AS rate_pct
FROM (SELECT *, unnest(types) AS error_type FROM typed WHERE errors <> 'N/A')
GROUP BY error_type, use_chip, channel_rows
