WITH records AS (
    FROM clean_users
    UNION ALL BY NAME
    (
        SELECT DISTINCT ON (id, changed_at) *
        FROM read_customer_records
        WHERE id IS NOT NULL AND changed_at IS NOT NULL
        ORDER BY seq DESC
    )
),
opening AS (
    SELECT id, changed_at,
        struct_pack(address, employment_status, yearly_income, total_debt, credit_score) AS profile
    FROM records
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
SELECT id AS customer_id, (row_number() OVER versions)::INT AS version, changed_at AS valid_from,
    lead(changed_at) OVER versions AS valid_to, valid_to IS NULL AS is_current, profile.*
FROM opening
WINDOW versions AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
