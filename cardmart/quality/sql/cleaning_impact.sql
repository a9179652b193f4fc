WITH raw AS (
    SELECT 'users' AS table_name, * FROM raw_users
    UNPIVOT INCLUDE NULLS (before FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'cards', * FROM raw_cards
    UNPIVOT INCLUDE NULLS (before FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
),
cleaned AS (
    SELECT 'users' AS table_name, * FROM (
        SELECT row_no, COLUMNS(* EXCLUDE (row_no, seq, changed_at, raw_id))::VARCHAR
        FROM read_customer_records WHERE id IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (after FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'cards', * FROM (
        SELECT row_no, COLUMNS(* EXCLUDE (row_no, kept_row_no))::VARCHAR FROM usable_card_records
    ) UNPIVOT INCLUDE NULLS (after FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT table_name, column_name,
    count(*) FILTER (before IS NOT DISTINCT FROM after) AS kept,
    count(*) FILTER (before <> after) AS rewritten,
    count(before) FILTER (after IS NULL) AS emptied,
    count(after) FILTER (before IS NULL) AS filled
FROM (
    SELECT table_name, column_name, before, after FROM raw JOIN cleaned USING (table_name, row_no, column_name)
    UNION ALL
    SELECT 'transactions', unnest(map_keys(texts)), unnest(map_values(texts)), unnest(map_values(results))
    FROM (
        SELECT original::MAP(VARCHAR, VARCHAR) AS texts, cleaned::MAP(VARCHAR, VARCHAR) AS results
        FROM read_payment_rows
        WHERE origin = 'raw_transactions' AND is_accepted
    )
)
GROUP BY ALL
