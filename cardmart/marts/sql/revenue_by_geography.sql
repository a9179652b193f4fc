SELECT merchant_state, merchant_city,
    count(*) AS total_transactions,
    sum(gross)::DECIMAL(28, 2) AS gross_revenue,
    sum(amount)::DECIMAL(28, 2) AS net_revenue,
    ((sum(purchase) * 1000)::HUGEINT // count(purchase) * 0.001)::DECIMAL(18, 2)
        AS avg_transaction_amount,
    count(*) FILTER (is_refund) AS refund_count
FROM wide_facts
WHERE merchant_state <> 'N/A'
GROUP BY ALL
