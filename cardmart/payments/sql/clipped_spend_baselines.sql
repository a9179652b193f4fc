WITH RECURSIVE clipping AS (
    SELECT client_id, count(*) AS purchase_count, 0 AS rounds, list((amount * 100)::BIGINT) AS cents
    FROM dedup_transactions
    WHERE amount >= 0 AND client_id IS NOT NULL
    GROUP BY client_id
    UNION ALL
    SELECT client_id, purchase_count, rounds + 1, list_filter(cents, lambda c: c <= highest)
    FROM (SELECT *, list_avg(cents) + 3 * list_stddev_samp(cents) AS highest FROM clipping)
    WHERE list_max(cents) > highest
)
SELECT client_id, purchase_count, purchase_count - len(cents) AS removed_count, rounds,
    list_avg(cents) / 100 AS mean_amount, list_stddev_samp(cents) / 100 AS stddev_amount,
    (list_max(cents) * 0.01)::DECIMAL(18, 2) AS max_kept
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY client_id)
