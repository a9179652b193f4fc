WITH versions AS (
    SELECT * RENAME (id AS transaction_id), 'update' AS origin, 1 AS precedence FROM valid_messages
    UNION ALL BY NAME
    SELECT *, 'history' AS origin, 2 AS precedence FROM dedup_transactions
    UNION ALL BY NAME
    SELECT cleaned.*, cleaned.id AS transaction_id, ts, file_name, line_no, 'delivery' AS origin,
        3 AS precedence
    FROM read_payment_rows
    WHERE file_name IS NOT NULL AND is_accepted
),
current_versions AS (
    SELECT DISTINCT ON (transaction_id) * FROM versions ORDER BY precedence, seq DESC, file_name, line_no
)
SELECT transaction_id, ts, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
    merchant_state, zip, mcc, errors, origin
FROM current_versions
WHERE change_type IS DISTINCT FROM 'delete'
