WITH places AS (
    SELECT merchant_id, m.merchant_city, m.merchant_state,
        (t.merchant_city, t.merchant_state) IS DISTINCT FROM (m.merchant_city, m.merchant_state)
            AS is_elsewhere,
        count(*) AS n, sum(amount) AS net
    FROM clean_transactions t JOIN dim_merchant m USING (merchant_id)
    GROUP BY merchant_id, m.merchant_city, m.merchant_state, t.merchant_city, t.merchant_state
)
SELECT merchant_id, merchant_city, merchant_state,
    count(*) AS location_count,
    sum(n)::BIGINT AS total_transactions,
    (sum(n) FILTER (is_elsewhere))::BIGINT AS elsewhere_transactions,
    ifnull(sum(net) FILTER (is_elsewhere), 0)::DECIMAL(28, 2) AS elsewhere_net,
    max(n) FILTER (is_elsewhere) = max(n) AS is_tied
FROM places
GROUP BY ALL
HAVING location_count > 1
