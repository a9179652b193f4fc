-- Every payment row of the history, the change feed and the delivered files, with its cleaned
-- values and the names of the strict columns that cannot be read.
WITH arrived AS (
    SELECT 'raw_transactions' AS origin, * FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'transaction_updates' AS origin, * FROM transaction_updates
    UNION ALL BY NAME
    SELECT 'transaction_lines' AS origin, * FROM parse_transaction_csv
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(COLUMNS('^(id|.+_id|mcc)$'), ' *[+-]?[0-9]+ *')
            THEN try_cast(COLUMNS('^(id|.+_id|mcc)$') AS BIGINT)
        END AS "\1_value",
        CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *')
            THEN try_cast(trim(date, ' ') AS TIMESTAMP)
        END AS ts,
        try_cast(regexp_extract(
            translate(amount, '$,', ''),
            '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1
        ) AS DECIMAL(18, 2)) AS amount_value
    FROM arrived
)
SELECT origin, seq, posted_at, change_type, file_name, line_no, well_formed,
    id IS NOT NULL AS has_id,
    list_filter([
        {'name': 'id', 'text': id, 'is_read': id_value IS NOT NULL},
        {'name': 'date', 'text': date, 'is_read': ts IS NOT NULL},
        {'name': 'client_id', 'text': client_id, 'is_read': client_id_value IS NOT NULL},
        {'name': 'card_id', 'text': card_id, 'is_read': card_id_value IS NOT NULL},
        {'name': 'amount', 'text': amount, 'is_read': amount_value IS NOT NULL},
        {'name': 'merchant_id', 'text': merchant_id, 'is_read': merchant_id_value IS NOT NULL},
        {'name': 'mcc', 'text': mcc, 'is_read': mcc_value IS NOT NULL}
    ], lambda c: c.text IS NOT NULL AND NOT c.is_read) AS unreadable,
    has_id AND len(unreadable) = 0 AS is_accepted,
    ts,
    struct_pack(id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
        merchant_state, zip, mcc, errors) AS original,
    {
        'id': id_value,
        'date': ts::DATE,
        'client_id': client_id_value,
        'card_id': card_id_value,
        'amount': amount_value,
        'use_chip': CASE
            WHEN use_chip IN ('Swipe Transaction', 'Chip Transaction', 'Chip Card Transaction')
                THEN 'In-Store'
            ELSE if(use_chip = 'Online Transaction', 'Online', 'Unknown')
        END,
        'merchant_id': merchant_id_value,
        'merchant_city': if(merchant_city ILIKE 'online', 'N/A', trim(merchant_city, ' ')),
        'merchant_state': ifnull(merchant_state, 'N/A'),
        'zip': ifnull(string_split(zip, '.')[1], 'N/A'),
        'mcc': mcc_value,
        'errors': ifnull(errors, 'N/A')
    } AS cleaned
FROM typed
