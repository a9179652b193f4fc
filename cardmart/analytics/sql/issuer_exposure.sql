SELECT issuer_bank_name, issuer_risk_rating,
    count(*) AS card_count,
    count(DISTINCT client_id) AS owner_count,
    ifnull(sum(credit_limit), 0)::DECIMAL(28, 2) AS total_credit_limit,
    ifnull(sum(facts), 0)::BIGINT AS total_transactions,
    ifnull(sum(spend), 0)::DECIMAL(28, 2) AS net_spend,
    count(*) FILTER (card_on_dark_web) AS dark_web_cards,
    ifnull(sum(credit_limit) FILTER (card_on_dark_web), 0)::DECIMAL(28, 2) AS dark_web_limit,
    ifnull(sum(spend) FILTER (card_on_dark_web), 0)::DECIMAL(28, 2) AS dark_web_spend
FROM dim_card
LEFT JOIN (SELECT card_key, count(*) AS facts, sum(amount) AS spend FROM wide_facts GROUP BY ALL)
    USING (card_key)
GROUP BY ALL
