WITH yearly AS (
    SELECT merchant_state, year, merchant_id, count(*) AS total_transactions,
        ifnull(sum(amount), 0)::DECIMAL(28, 2) AS net_revenue
    FROM wide_facts
    WHERE merchant_state <> 'N/A' AND date_key IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT merchant_state, year,
        row_number() OVER (state_year ORDER BY net_revenue DESC, merchant_id) AS position,
        merchant_id, total_transactions, net_revenue,
        ((net_revenue * 10000000)::HUGEINT
            // nullif((sum(net_revenue) OVER state_year * 100)::HUGEINT, 0) * 0.001)::DECIMAL(18, 2)
            AS share_pct
    FROM yearly
    WINDOW state_year AS (PARTITION BY merchant_state, year)
)
SELECT r.*, p.position AS prior_position
FROM ranked r LEFT JOIN ranked p ON p.merchant_id = r.merchant_id AND p.year = r.year - 1
WHERE r.position <= 10
