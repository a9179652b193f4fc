SELECT customer_id, gender, current_age, employment_status, education_level, yearly_income,
    total_debt, credit_score,
    count(*) AS total_transactions,
    sum(gross)::DECIMAL(28, 2) AS lifetime_spend,
    ifnull(-sum(amount) FILTER (is_refund), 0)::DECIMAL(28, 2) AS total_refunded,
    ((sum(purchase) * 1000)::HUGEINT // count(purchase) * 0.001)::DECIMAL(18, 2)
        AS avg_transaction_amount,
    min(full_date) AS first_transaction_date,
    max(full_date) AS last_transaction_date
FROM wide_facts JOIN dim_customer USING (customer_id)
WHERE date_key IS NOT NULL
GROUP BY ALL
