-- The standard form of each distinct text of the eight label columns.
WITH texts AS (
    SELECT unnest(['employment_status', 'education_level']) AS field,
        unnest([employment_status, education_level]) AS raw_value
    FROM (FROM raw_users UNION ALL BY NAME FROM user_updates)
    UNION
    SELECT
        unnest(['card_brand', 'card_type', 'issuer_bank_name', 'issuer_bank_state',
            'issuer_bank_type', 'issuer_risk_rating']),
        unnest([card_brand, card_type, issuer_bank_name, issuer_bank_state,
            issuer_bank_type, issuer_risk_rating])
    FROM raw_cards
),
tidied AS (
    SELECT *, field IN ('card_brand', 'card_type') AS is_card_kind,
        regexp_replace(raw_value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped,
        CASE
            WHEN is_card_kind THEN regexp_replace(stripped, '[\t-\r\x{85}\pZ]+', '', 'g')
            WHEN field = 'education_level' THEN regexp_replace(stripped, '[\t-\r\x{85}\pZ]+', ' ', 'g')
            ELSE stripped
        END AS spelling
    FROM texts
)
SELECT field, raw_value, spelling, a.label IS NOT NULL AS is_alias,
    coalesce(a.label, spelling, if(is_card_kind, 'Unknown', NULL)) AS label
FROM tidied LEFT JOIN label_aliases a USING (field, spelling)
