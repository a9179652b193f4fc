WITH active AS (
    SELECT client_id
    FROM dim_card
    WHERE (expires = 'Unknown' OR try_strptime(expires, '%m/%Y') >= DATE '2025-06-01')
        AND card_key IN (
            SELECT card_key FROM wide_facts WHERE full_date BETWEEN '2024-06-16' AND '2025-06-15'
        )
),
histogram AS (
    SELECT active_cards, count(*) AS customer_count,
        sum(count(*)) OVER (ORDER BY active_cards) AS upto, sum(count(*)) OVER () AS everyone
    FROM (
        SELECT count(client_id) AS active_cards
        FROM dim_customer LEFT JOIN active ON client_id = customer_id
        GROUP BY customer_id
    )
    GROUP BY active_cards
)
SELECT active_cards, customer_count,
    (100000 * customer_count // everyone * 0.001)::DECIMAL(18, 2) AS customer_pct,
    (100000 * upto // everyone * 0.001)::DECIMAL(18, 2) AS cumulative_pct,
    active_cards = (SELECT min(active_cards) FROM histogram WHERE 2 * upto >= everyone) AS is_median
FROM histogram
