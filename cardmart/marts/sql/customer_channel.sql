SELECT customer_id,
    count(*) FILTER (use_chip = 'Online') AS online_transactions,
    count(*) FILTER (use_chip = 'In-Store') AS instore_transactions,
    sum(if(use_chip = 'Online', amount, 0))::DECIMAL(28, 2) AS online_spend,
    sum(if(use_chip = 'In-Store', amount, 0))::DECIMAL(28, 2) AS instore_spend,
    (100000 * online_transactions // count(*) * 0.001)::DECIMAL(18, 2) AS online_pct,
    (100000 * instore_transactions // count(*) * 0.001)::DECIMAL(18, 2) AS instore_pct
FROM wide_facts
WHERE customer_key IS NOT NULL
GROUP BY customer_id
