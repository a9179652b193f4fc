WITH reviewed AS (
    SELECT is_fraud, CASE
        WHEN bool_or(flag_reason = 'Dark Web Card') THEN 'Dark Web Card'
        WHEN bool_or(flag_reason = 'Transaction Error') THEN 'Transaction Error'
        ELSE ifnull(any_value(flag_reason), 'Not Flagged')
    END AS flag
    FROM fraud_verdicts LEFT JOIN suspicious_transactions USING (transaction_id)
    WHERE transaction_id IN (SELECT id FROM clean_transactions)
    GROUP BY transaction_id, is_fraud
)
SELECT flag AS flag_reason, count(*) AS reviewed_count, count(*) FILTER (is_fraud) AS fraud_count,
    (100000 * fraud_count // reviewed_count * 0.001)::DECIMAL(18, 2) AS fraud_rate_pct,
    (100000 * fraud_count // nullif(sum(fraud_count) OVER (), 0) * 0.001)::DECIMAL(18, 2)
        AS pct_of_all_fraud
FROM reviewed
GROUP BY flag
