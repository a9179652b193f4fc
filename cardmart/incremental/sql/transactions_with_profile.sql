SELECT transaction_id, client_id, ts, amount, version, employment_status, yearly_income, credit_score
FROM dedup_transactions
LEFT JOIN customer_history ON customer_id = client_id
    AND ts >= ifnull(valid_from, '-infinity') AND ts < ifnull(valid_to, 'infinity')
