WITH bought AS (
    SELECT client_id, amount, ts,
        date_trunc('month', min(ts) OVER (PARTITION BY client_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, ts)::INT AS months_since
    FROM dedup_transactions
    WHERE amount > 0 AND client_id IS NOT NULL AND ts IS NOT NULL
),
grid AS (
    SELECT cohort_month,
        unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(ts) FROM bought))))::INT
            AS months_since,
        cohort_size
    FROM (SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM bought GROUP BY ALL)
)
SELECT cohort_month, months_since, cohort_size,
    count(DISTINCT client_id) AS active_customers,
    ifnull(sum(amount), 0)::DECIMAL(28, 2) AS spend,
    (100000 * active_customers // cohort_size * 0.001)::DECIMAL(18, 2) AS retention_pct
FROM grid LEFT JOIN bought USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
