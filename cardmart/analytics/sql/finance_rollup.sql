SELECT ['month', 'quarter', 'year', 'total'][1 + bit_count(grouping(year, quarter, month))] AS level,
    year, quarter, month, ifnull(use_chip, 'All') AS channel,
    count(*) AS total_transactions,
    count(*) FILTER (is_refund) AS refund_count,
    ifnull(sum(purchase), 0)::DECIMAL(28, 2) AS gross_revenue,
    ifnull(sum(amount), 0)::DECIMAL(28, 2) AS net_revenue,
    count(DISTINCT customer_key) AS active_customers
FROM wide_facts
WHERE date_key IS NOT NULL
GROUP BY ROLLUP (year, quarter, month), ROLLUP (use_chip)
HAVING count(*) > 0
