WITH cells AS (
    SELECT unnest(['per_capita_income', 'yearly_income', 'total_debt']) AS field, row_no,
        unnest([per_capita_income, yearly_income, total_debt]) AS raw_value
    FROM raw_users
    UNION ALL
    SELECT 'credit_limit', row_no, credit_limit FROM raw_cards
)
SELECT c.*,
    if(field = 'credit_limit', as_limit, as_income) AS parsed_value,
    CASE
        WHEN c.raw_value IS NULL THEN 'missing'
        WHEN field = 'credit_limit' AND is_placeholder THEN 'placeholder'
        WHEN field = 'credit_limit' AND figure = 'ten thousand' THEN 'words'
        WHEN dollars IS NULL THEN 'unreadable'
        ELSE if(is_scaled, 'scaled', 'plain')
    END AS outcome
FROM cells c JOIN money_readings r ON r.raw_value IS NOT DISTINCT FROM c.raw_value
