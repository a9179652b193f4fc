SELECT year, month, month_name,
    count(*) AS total_transactions,
    sum(gross)::DECIMAL(28, 2) AS gross_revenue,
    ifnull(-sum(amount) FILTER (is_refund), 0)::DECIMAL(28, 2) AS total_refund_amount,
    sum(amount)::DECIMAL(28, 2) AS net_revenue,
    count(*) FILTER (is_refund) AS refund_count,
    (100000 * refund_count // total_transactions * 0.001)::DECIMAL(18, 2) AS refund_rate_pct
FROM wide_facts
WHERE date_key IS NOT NULL
GROUP BY year, month, month_name
