WITH yearly AS (
    SELECT mcc_code, category, year, count(*) AS total_transactions,
        sum(amount)::DECIMAL(28, 2) AS net_revenue
    FROM wide_facts
    WHERE mcc_key IS NOT NULL AND date_key IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    if(lag(year) OVER code = year - 1, lag(net_revenue) OVER code, NULL) AS prior_year_revenue,
    (((net_revenue - prior_year_revenue) * 10000000)::HUGEINT
        // nullif((prior_year_revenue * 100)::HUGEINT, 0) * 0.001)::DECIMAL(18, 2) AS yoy_growth_pct
FROM yearly
WINDOW code AS (PARTITION BY mcc_code ORDER BY year)
