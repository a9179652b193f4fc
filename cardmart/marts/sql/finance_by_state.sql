WITH states AS (
    SELECT merchant_state,
        count(*) AS total_transactions,
        sum(gross)::DECIMAL(28, 2) AS gross_revenue,
        sum(amount)::DECIMAL(28, 2) AS net_revenue,
        count(*) FILTER (is_refund) AS refund_count
    FROM wide_facts
    WHERE merchant_state <> 'N/A'
    GROUP BY ALL
)
SELECT *,
    ((net_revenue * 10000000)::HUGEINT // nullif((sum(net_revenue) OVER () * 100)::HUGEINT, 0)
        * 0.001)::DECIMAL(18, 2) AS pct_of_total_revenue
FROM states
