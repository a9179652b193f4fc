WITH records AS (
    SELECT 'users' AS source, row_no, max(row_no) OVER (PARTITION BY id) AS kept_row_no,
        false AS id_lost
    FROM read_customer_records
    WHERE id IS NOT NULL AND row_no IS NOT NULL
    UNION ALL
    SELECT 'cards', row_no, kept_row_no, id NOT IN (SELECT id FROM clean_cards)
    FROM usable_card_records
    UNION ALL
    SELECT 'mcc', row_no, min(row_no) OVER (PARTITION BY code), false
    FROM read_category_records
    WHERE code IS NOT NULL
),
texts AS (
    SELECT 'users' AS source, row_no, list_value(*COLUMNS(* EXCLUDE (row_no))) AS fields FROM raw_users
    UNION ALL
    SELECT 'cards', row_no, list_value(*COLUMNS(* EXCLUDE (row_no))) FROM raw_cards
    UNION ALL
    SELECT 'mcc', row_no, list_value(*COLUMNS(* EXCLUDE (row_no))) FROM raw_mcc
)
SELECT r.source, r.row_no, kept_row_no, own.fields IS NOT DISTINCT FROM kept.fields AS exact_repeat,
    id_lost
FROM records r
JOIN texts own ON own.source = r.source AND own.row_no = r.row_no
JOIN texts kept ON kept.source = r.source AND kept.row_no = kept_row_no
WHERE r.row_no <> kept_row_no
