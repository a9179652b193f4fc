WITH restated AS (
    SELECT year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name,
        count(*) AS total_transactions,
        sum(if(amount < 0, 0, amount))::DECIMAL(28, 2) AS gross_revenue,
        sum(if(amount < 0, -amount, 0))::DECIMAL(28, 2) AS total_refund_amount,
        sum(amount)::DECIMAL(28, 2) AS net_revenue,
        count(*) FILTER (amount < 0) AS refund_count,
        (100000 * refund_count // total_transactions * 0.001)::DECIMAL(18, 2) AS refund_rate_pct
    FROM merge_transaction_updates LEFT JOIN dim_card USING (card_id)
    WHERE date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT year, month, month_name, n.* EXCLUDE (year, month, month_name),
    o.net_revenue AS previous_net_revenue,
    CASE
        WHEN o.total_transactions IS NULL THEN 'new'
        WHEN n.total_transactions IS NULL THEN 'removed'
        ELSE if(o IS NOT DISTINCT FROM n, 'unchanged', 'restated')
    END AS status
FROM finance_monthly o FULL JOIN restated n USING (year, month, month_name)
