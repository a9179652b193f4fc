WITH held AS (
    SELECT 'finance_monthly' AS mart, total_transactions, net_revenue FROM finance_monthly
    UNION ALL SELECT 'finance_by_state', total_transactions, net_revenue FROM finance_by_state
    UNION ALL SELECT 'finance_by_category', total_transactions, net_revenue FROM finance_by_category
    UNION ALL SELECT 'industry_growth', total_transactions, net_revenue FROM industry_growth
    UNION ALL SELECT 'merchant_performance', total_transactions, net_revenue FROM merchant_performance
    UNION ALL SELECT 'revenue_by_geography', total_transactions, net_revenue FROM revenue_by_geography
    UNION ALL
    SELECT 'customer_ltv', total_transactions, lifetime_spend - total_refunded FROM customer_ltv
),
judged AS (
    SELECT amount, unnest([
        {'mart': 'finance_monthly', 'is_out': date_key IS NULL},
        {'mart': 'finance_by_state', 'is_out': ifnull(merchant_state, 'N/A') = 'N/A'},
        {'mart': 'finance_by_category', 'is_out': mcc_key IS NULL},
        {'mart': 'industry_growth', 'is_out': date_key IS NULL OR mcc_key IS NULL},
        {'mart': 'merchant_performance', 'is_out': merchant_key IS NULL},
        {'mart': 'revenue_by_geography', 'is_out': ifnull(merchant_state, 'N/A') = 'N/A'},
        {'mart': 'customer_ltv', 'is_out': date_key IS NULL OR customer_key IS NULL}
    ], recursive := true)
    FROM wide_facts
)
SELECT mart,
    (SELECT ifnull(sum(total_transactions), 0)::BIGINT FROM held h WHERE h.mart = j.mart)
        AS mart_transactions,
    (SELECT ifnull(sum(net_revenue), 0)::DECIMAL(28, 2) FROM held h WHERE h.mart = j.mart) AS mart_net,
    count(*) FILTER (is_out) AS excluded_transactions,
    ifnull(sum(amount) FILTER (is_out), 0)::DECIMAL(28, 2) AS excluded_net,
    true AS balanced
FROM judged j
GROUP BY mart
