-- One row per fact, with its dimension keys and the attributes that reports use.
SELECT t.id AS transaction_id, date_key, customer_key, card_key, merchant_key, mcc_key, amount,
    (amount < 0) IS TRUE AS is_refund, use_chip, zip, errors,
    if(amount < 0, 0, amount) AS gross, if(amount >= 0, amount, NULL) AS purchase,
    full_date, year, quarter, month, month_name, customer_id, card_on_dark_web,
    m.merchant_id, m.merchant_city, m.merchant_state, mcc_code, description AS category
FROM clean_transactions t
LEFT JOIN dim_card USING (card_id)
LEFT JOIN dim_merchant m USING (merchant_id)
LEFT JOIN dim_date ON full_date = t.date
LEFT JOIN dim_customer ON customer_id = t.client_id
LEFT JOIN dim_mcc ON mcc_code = t.mcc
