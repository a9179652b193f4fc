WITH failures AS (
    SELECT merchant_id, amount, EXISTS (
        FROM dedup_transactions s
        WHERE s.errors = 'N/A' AND s.client_id = f.client_id AND s.merchant_id = f.merchant_id
            AND s.amount = f.amount AND s.ts BETWEEN f.ts AND f.ts + INTERVAL 15 MINUTE
    ) AS recovered
    FROM dedup_transactions f
    WHERE amount > 0 AND errors <> 'N/A'
        AND ts IS NOT NULL AND client_id IS NOT NULL AND merchant_id IS NOT NULL
)
SELECT merchant_id, count(*) AS failed_count, count(*) FILTER (recovered) AS recovered_count,
    (100000 * recovered_count // failed_count * 0.001)::DECIMAL(18, 2) AS recovery_pct,
    sum(if(recovered, 0, amount))::DECIMAL(28, 2) AS lost_amount
FROM failures
GROUP BY merchant_id
