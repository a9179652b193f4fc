SELECT transaction_id, lag(transaction_id) OVER charges AS previous_id, card_id, merchant_id, amount,
    ts, date_diff('second', lag(ts) OVER charges, ts) AS gap_seconds
FROM dedup_transactions
WHERE amount > 0 AND errors = 'N/A'
    AND ts IS NOT NULL AND card_id IS NOT NULL AND merchant_id IS NOT NULL
WINDOW charges AS (PARTITION BY card_id, merchant_id, amount ORDER BY ts, transaction_id)
QUALIFY gap_seconds <= 300
