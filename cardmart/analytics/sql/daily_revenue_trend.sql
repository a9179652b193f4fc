WITH daily AS (
    SELECT mcc_code, full_date, count(transaction_id) AS total_transactions,
        ifnull(sum(amount), 0)::DECIMAL(28, 2) AS net_revenue
    FROM (
        SELECT mcc_code, unnest((SELECT list(full_date) FROM dim_date)) AS full_date
        FROM (SELECT DISTINCT mcc_code FROM wide_facts WHERE mcc_key + date_key IS NOT NULL)
    )
    LEFT JOIN wide_facts USING (mcc_code, full_date)
    GROUP BY ALL
)
SELECT *,
    (sum(net_revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(28, 2) AS net_7_days,
    (sum(net_revenue) OVER (days RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(28, 2) AS net_28_days,
    (sum(net_revenue) OVER (PARTITION BY mcc_code, year(full_date) ORDER BY full_date))::DECIMAL(28, 2)
        AS net_year_to_date,
    (SELECT net_revenue FROM daily p WHERE p.mcc_code = d.mcc_code AND p.full_date = d.full_date - 364)
        AS net_year_ago
FROM daily d
WINDOW days AS (PARTITION BY mcc_code ORDER BY full_date)
