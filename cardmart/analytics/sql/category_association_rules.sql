-- Frequent sets grow by one larger code at a time, each with the list of baskets that hold it.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY client_id, date_trunc('month', date)) AS basket, mcc
    FROM clean_transactions
    WHERE amount > 0 AND date IS NOT NULL AND client_id IS NOT NULL AND mcc IS NOT NULL
),
frequent AS (
    SELECT [mcc] AS codes, list(basket) AS holders
    FROM items
    GROUP BY mcc
    HAVING 100 * count(*) >= (SELECT max(basket) FROM items)
    UNION ALL
    SELECT list_append(codes, mcc), list(basket)
    FROM (SELECT codes, unnest(holders) AS basket FROM frequent) JOIN items USING (basket)
    WHERE mcc > codes[-1]
    GROUP BY codes, mcc
    HAVING 100 * count(*) >= (SELECT max(basket) FROM items)
),
rules AS (
    SELECT *, list_filter(codes, lambda code: code <> consequent) AS others
    FROM (SELECT codes, unnest(codes) AS consequent, len(holders) AS basket_count FROM frequent)
)
SELECT array_to_string(others, ',') AS antecedent, consequent, basket_count,
    basket_count / (SELECT max(basket) FROM items) AS support,
    basket_count / len(given.holders) AS confidence,
    confidence * (SELECT max(basket) FROM items) / len(implied.holders) AS lift
FROM rules
JOIN frequent given ON given.codes = others
JOIN frequent implied ON implied.codes = [consequent]
