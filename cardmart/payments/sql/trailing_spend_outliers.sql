SELECT transaction_id, client_id, full_date, amount,
    count(*) OVER past AS baseline_count,
    avg(cents) OVER past / 100 AS baseline_mean,
    stddev_samp(cents) OVER past / 100 AS baseline_stddev
FROM (SELECT *, ts::DATE AS full_date, (amount * 100)::BIGINT AS cents FROM dedup_transactions)
WHERE amount >= 0 AND ts IS NOT NULL AND client_id IS NOT NULL
WINDOW past AS (
    PARTITION BY client_id ORDER BY full_date
    RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_count >= 10 AND cents > avg(cents) OVER past + 3 * stddev_samp(cents) OVER past
