SELECT r.transaction_id AS refund_id, -r.amount AS refund_amount,
    p.transaction_id AS purchase_id, p.amount AS purchase_amount,
    (r.ts::DATE - p.ts::DATE)::INT AS days_between,
    CASE WHEN p.amount IS NULL THEN 'none' WHEN p.amount = -r.amount THEN 'full' ELSE 'partial' END
        AS match_kind
FROM dedup_transactions r
LEFT JOIN dedup_transactions p
    ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount >= -r.amount
    AND p.ts BETWEEN r.ts - INTERVAL 60 DAY AND r.ts
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY p.ts DESC, p.transaction_id DESC) = 1
