SELECT id AS transaction_id, ts, * EXCLUDE (id, date, ts),
    count(*) OVER (PARTITION BY id) AS copies,
    count(DISTINCT t) OVER (PARTITION BY id) > 1 AS conflicting
FROM timed_transactions t
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ts, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state,
        zip, mcc, errors
) = 1
