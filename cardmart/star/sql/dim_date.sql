WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS d
    FROM clean_transactions
)
SELECT row_number() OVER (ORDER BY d) AS date_key, d AS full_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
    weekofyear(d)::INT AS week_number, day(d)::INT AS day, isodow(d)::INT AS day_of_week,
    dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM days
