SELECT customer_id,
    count(card_key) AS total_cards,
    count(*) FILTER (has_chip) AS cards_with_chip,
    count(*) FILTER (card_on_dark_web) AS dark_web_cards,
    ((sum(credit_limit) * 1000)::HUGEINT // count(credit_limit) * 0.001)::DECIMAL(18, 2)
        AS avg_credit_limit,
    sum(credit_limit)::DECIMAL(28, 2) AS total_credit_limit,
    count(*) FILTER (card_type = 'Credit') AS credit_cards,
    count(*) FILTER (card_type = 'Debit') AS debit_cards,
    count(*) FILTER (card_type = 'Debit (Prepaid)') AS prepaid_cards
FROM dim_customer LEFT JOIN dim_card ON client_id = customer_id
GROUP BY ALL
