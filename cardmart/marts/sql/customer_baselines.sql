-- Whole cents keep the deviation of identical amounts at exactly zero.
SELECT customer_id,
    avg((amount * 100)::BIGINT) / 100 AS customer_avg_amount,
    stddev_samp((amount * 100)::BIGINT) / 100 AS customer_stddev,
    avg((amount * 100)::BIGINT) + 3 * stddev_samp((amount * 100)::BIGINT) AS limit_cents
FROM wide_facts
WHERE customer_id IS NOT NULL AND NOT is_refund
GROUP BY ALL
