SELECT DISTINCT ON (1) try_cast(transaction_id AS BIGINT) AS transaction_id, is_fraud
FROM fraud_labels
WHERE is_fraud IS NOT NULL AND regexp_full_match(transaction_id, ' *[+-]?[0-9]+ *')
ORDER BY reviewed_at DESC, is_fraud DESC
