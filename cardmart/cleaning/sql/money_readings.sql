-- How each distinct income, debt or limit text reads as a number, before the rules of its field.
WITH texts AS (
    SELECT unnest([per_capita_income, yearly_income, total_debt]) AS raw_value FROM raw_users
    UNION
    SELECT unnest([per_capita_income, yearly_income, total_debt]) FROM user_updates
    UNION
    SELECT credit_limit FROM raw_cards
),
split AS (
    SELECT raw_value,
        lower(translate(
            regexp_replace(raw_value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '$,', ''
        )) AS figure,
        regexp_extract(
            figure,
            '^[\t-\r\x{85}\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)[\t-\r\x{85}\pZ]*([km]?)$',
            ['number', 'suffix']
        ) AS part
    FROM texts
)
SELECT raw_value, figure, part.suffix <> '' AS is_scaled,
    try_cast(
        try_cast(part.number AS DECIMAL(30, 12))
            * CASE part.suffix WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END
        AS DECIMAL(18, 2)
    ) AS dollars,
    figure IN ('', 'n/a', 'error_value', 'limit_unknown', '9999999') AS is_placeholder,
    CASE
        WHEN raw_value IS NULL THEN 0
        WHEN is_placeholder THEN NULL
        WHEN figure = 'ten thousand' THEN 10000
        ELSE if(is_scaled, dollars, abs(dollars))
    END::DECIMAL(18, 2) AS as_limit,
    ifnull(dollars, 0) AS as_income
FROM split
