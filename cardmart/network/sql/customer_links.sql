WITH pairs AS (
    SELECT x.customer_id AS a, y.customer_id AS b
    FROM dim_customer x JOIN dim_customer y USING (latitude, longitude)
    WHERE lower(x.address) = lower(y.address) AND x.address <> ''
    UNION
    SELECT t.client_id, c.client_id
    FROM clean_transactions t JOIN dim_card c USING (card_id)
    WHERE t.client_id IN (SELECT customer_id FROM dim_customer)
        AND c.client_id IN (SELECT customer_id FROM dim_customer)
)
FROM (FROM pairs UNION SELECT b, a FROM pairs) WHERE a <> b
