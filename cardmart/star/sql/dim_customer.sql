SELECT row_number() OVER (ORDER BY id) AS customer_key, id AS customer_id, gender, birth_year,
    birth_month, * EXCLUDE (id, gender, birth_year, birth_month)
FROM clean_users
