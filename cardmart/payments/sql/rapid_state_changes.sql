SELECT transaction_id, card_id, ts, state,
    lag(transaction_id) OVER uses AS previous_id, lag(state) OVER uses AS previous_state,
    date_diff('second', lag(ts) OVER uses, ts) AS gap_seconds
FROM (SELECT *, upper(trim(merchant_state, ' ')) AS state FROM dedup_transactions)
WHERE use_chip = 'In-Store' AND amount > 0 AND ts IS NOT NULL AND card_id IS NOT NULL
    AND state NOT IN ('', 'N/A')
WINDOW uses AS (PARTITION BY card_id ORDER BY ts, transaction_id)
QUALIFY gap_seconds <= 3600 AND previous_state <> state
