WITH days AS (
    SELECT *,
        day - lag(day) OVER (PARTITION BY client_id, merchant_id, amount ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT client_id, merchant_id, amount, ts::DATE AS day
        FROM dedup_transactions
        WHERE amount > 0 AND errors = 'N/A'
            AND ts IS NOT NULL AND client_id IS NOT NULL AND merchant_id IS NOT NULL
    )
),
runs AS (
    SELECT *, max(if(gap BETWEEN 26 AND 35, NULL, day))
        OVER (PARTITION BY client_id, merchant_id, amount ORDER BY day) AS first_date
    FROM days
)
SELECT client_id, merchant_id, amount, first_date, max(day) AS last_date, count(*) AS charge_count,
    max(day) + 35 >= (SELECT max(date) FROM clean_transactions) AS is_active
FROM runs
GROUP BY client_id, merchant_id, amount, first_date
HAVING charge_count >= 3
