SELECT mcc, ['month', 'year', 'total'][1 + bit_count(grouping(year, month))] AS level, year, month,
    count(*) AS transaction_count, count(DISTINCT client_id) AS customers
FROM (SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM clean_transactions)
WHERE date IS NOT NULL AND client_id IS NOT NULL AND mcc IS NOT NULL
GROUP BY mcc, ROLLUP (year, month)
