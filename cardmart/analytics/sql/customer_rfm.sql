WITH measured AS (
    SELECT customer_id, (DATE '2025-06-15' - last_transaction_date)::INT AS recency_days,
        total_transactions AS frequency, ifnull(lifetime_spend, 0) AS monetary
    FROM customer_ltv
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM measured
