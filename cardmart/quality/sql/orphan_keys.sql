WITH orphans AS (
    SELECT 'transaction_customer' AS relation, client_id AS missing_id, amount, date
    FROM clean_transactions ANTI JOIN dim_customer ON client_id = customer_id
    UNION ALL
    SELECT 'transaction_card', card_id, amount, date
    FROM clean_transactions ANTI JOIN dim_card USING (card_id)
    UNION ALL
    SELECT 'transaction_mcc', mcc, amount, date
    FROM clean_transactions ANTI JOIN dim_mcc ON mcc = mcc_code
    UNION ALL
    SELECT 'card_customer', client_id, NULL, NULL
    FROM dim_card ANTI JOIN dim_customer ON client_id = customer_id
)
SELECT relation, missing_id, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS net_amount,
    min(date) AS first_date, max(date) AS last_date
FROM orphans
GROUP BY ALL
