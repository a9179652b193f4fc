WITH members AS (
    SELECT merchant_id, client_id, count(*) OVER (PARTITION BY merchant_id) AS customers
    FROM clean_transactions
    WHERE amount > 0 AND merchant_id IS NOT NULL AND client_id IS NOT NULL
    GROUP BY merchant_id, client_id
    QUALIFY customers >= 10
)
SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b,
    a.customers AS customers_a, b.customers AS customers_b, count(*) AS shared_customers,
    shared_customers / (customers_a + customers_b - shared_customers) AS jaccard
FROM members a JOIN members b ON a.client_id = b.client_id AND a.merchant_id < b.merchant_id
GROUP BY 1, 2, 3, 4
HAVING 10 * shared_customers >= 3 * (customers_a + customers_b - shared_customers)
