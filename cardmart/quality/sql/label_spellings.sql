WITH cells AS (
    FROM (SELECT employment_status, education_level FROM raw_users)
    UNPIVOT INCLUDE NULLS (raw_value FOR field IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT card_brand, card_type, COLUMNS('^issuer_') FROM raw_cards)
    UNPIVOT INCLUDE NULLS (raw_value FOR field IN (COLUMNS(*)))
)
SELECT r.field, r.raw_value, r.label,
    CASE
        WHEN r.raw_value IS NULL THEN 'missing'
        WHEN is_alias THEN 'alias'
        WHEN r.label IN (SELECT a.label FROM label_aliases a WHERE a.field = r.field) THEN 'standard'
        ELSE 'unlisted'
    END AS status,
    row_count
FROM (SELECT field, raw_value, count(*) AS row_count FROM cells GROUP BY ALL) c
JOIN label_readings r ON r.field = c.field AND r.raw_value IS NOT DISTINCT FROM c.raw_value
