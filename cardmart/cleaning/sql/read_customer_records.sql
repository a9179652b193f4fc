-- Every record of the customer file and of the customer feed, cleaned. The id may be null.
WITH arrived AS (FROM raw_users UNION ALL BY NAME FROM user_updates),
numbers AS (
    SELECT *,
        try_cast(regexp_extract(
            COLUMNS(['retirement_age', 'birth_year', 'birth_month', 'latitude', 'longitude',
                'credit_score', 'num_credit_cards']),
            '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1
        ) AS DECIMAL(38, 20)) AS "\0_number"
    FROM arrived
)
SELECT row_no, seq, changed_at, id AS raw_id,
    if(regexp_full_match(id, ' *[+-]?[0-9]+ *'), try_cast(id AS BIGINT), NULL) AS id,
    try_cast(2025 - try_cast(birth_year_number AS INT)::BIGINT
        - (try_cast(birth_month_number AS INT) > 6)::INT AS INT) AS current_age,
    try_cast(retirement_age_number AS INT) AS retirement_age,
    try_cast(birth_year_number AS INT) AS birth_year,
    try_cast(birth_month_number AS INT) AS birth_month,
    regexp_replace(gender, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS gender,
    if(address IS NULL, NULL, ifnull(array_to_string(list_transform(
        regexp_extract_all(address, '[^\t-\r\x{85}\pZ]+'),
        lambda word: if(
            regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}'),
            array_to_string(list_transform(
                regexp_extract_all(word, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])
            ), ''),
            word
        )
    ), ' '), '')) AS address,
    try_cast(latitude_number AS DECIMAL(18, 2)) AS latitude,
    try_cast(longitude_number AS DECIMAL(18, 2)) AS longitude,
    (SELECT as_income FROM money_readings WHERE raw_value IS NOT DISTINCT FROM n.per_capita_income)
        AS per_capita_income,
    (SELECT as_income FROM money_readings WHERE raw_value IS NOT DISTINCT FROM n.yearly_income)
        AS yearly_income,
    (SELECT as_income FROM money_readings WHERE raw_value IS NOT DISTINCT FROM n.total_debt)
        AS total_debt,
    if(credit_score_number BETWEEN 300 AND 850, credit_score_number::INT, NULL) AS credit_score,
    greatest(try_cast(trunc(num_credit_cards_number) AS INT), 0) AS num_credit_cards,
    (SELECT label FROM label_readings
        WHERE field = 'employment_status' AND raw_value = n.employment_status) AS employment_status,
    (SELECT label FROM label_readings
        WHERE field = 'education_level' AND raw_value = n.education_level) AS education_level
FROM numbers n
