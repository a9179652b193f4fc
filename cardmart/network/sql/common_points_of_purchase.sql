WITH visits AS (
    SELECT merchant_id, card_id, bool_or(card_on_dark_web) IS TRUE AS is_leaked
    FROM clean_transactions JOIN dim_card USING (card_id)
    WHERE merchant_id IS NOT NULL
    GROUP BY ALL
),
base AS (SELECT avg(is_leaked::INT) AS rate FROM (SELECT DISTINCT card_id, is_leaked FROM visits))
SELECT merchant_id, count(*) AS card_count, count(*) FILTER (is_leaked) AS leaked_cards,
    leaked_cards / card_count AS leaked_share,
    count(*) FILTER (is_leaked) / count(*) / (SELECT rate FROM base) AS lift,
    count(*) * (SELECT rate FROM base) AS expected_leaked
FROM visits
GROUP BY merchant_id
HAVING leaked_cards >= 3
