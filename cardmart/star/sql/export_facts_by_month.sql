SELECT year, month, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS net_amount,
    count(date_key + customer_key + card_key + merchant_key + mcc_key) AS complete_rows
FROM wide_facts
GROUP BY ALL
