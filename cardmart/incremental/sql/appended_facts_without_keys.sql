-- The facts that the delivered files add, but for transaction_key, which may fall in any order.
WITH kept AS (
    SELECT DISTINCT ON (cleaned.id) cleaned.*
    FROM read_payment_rows
    WHERE origin = 'transaction_lines' AND is_accepted
        AND cleaned.id NOT IN (SELECT id FROM clean_transactions)
    ORDER BY file_name, line_no
),
merchants AS (
    SELECT merchant_id, row_number() OVER (ORDER BY merchant_key NULLS LAST, merchant_id) AS merchant_key
    FROM dim_merchant FULL JOIN (SELECT DISTINCT merchant_id FROM kept) USING (merchant_id)
),
days AS (
    SELECT full_date, row_number() OVER (ORDER BY date_key NULLS LAST, full_date) AS date_key
    FROM (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS full_date
        FROM (SELECT date FROM kept UNION ALL SELECT date FROM clean_transactions)
    )
    LEFT JOIN dim_date USING (full_date)
)
SELECT id AS transaction_id, date_key, customer_key, card_key, merchant_key, mcc_key, amount,
    (amount < 0) IS TRUE AS is_refund, use_chip, zip, errors
FROM kept
LEFT JOIN dim_card USING (card_id)
LEFT JOIN merchants USING (merchant_id)
LEFT JOIN days ON full_date = date
LEFT JOIN dim_customer ON customer_id = kept.client_id
LEFT JOIN dim_mcc ON mcc_code = mcc
