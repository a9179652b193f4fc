SELECT merchant_id, merchant_city, merchant_state,
    count(*) AS total_transactions,
    count(nullif(errors, 'N/A')) AS error_count,
    (100000 * error_count // total_transactions * 0.001)::DECIMAL(18, 2) AS error_rate_pct,
    string_agg(DISTINCT errors, ', ' ORDER BY errors) FILTER (errors <> 'N/A') AS error_types
FROM wide_facts
WHERE merchant_key IS NOT NULL
GROUP BY merchant_id, merchant_city, merchant_state
HAVING error_count > 0
