-- Every record of the card file, cleaned, with the texts of the columns that reject it.
WITH numbers AS (
    SELECT *,
        try_cast(regexp_extract(
            COLUMNS(['id', 'client_id', 'card_number', 'cvv', 'num_cards_issued',
                'year_pin_last_changed']),
            '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1
        ) AS DECIMAL(38, 10)) AS "\0_number",
        ifnull(strftime(try_strptime(
            regexp_extract(COLUMNS(['expires', 'acct_open_date']), '^[A-Za-z]{3}-\d\d$'), '%b-%y'
        ), '%m/%Y'), 'Unknown') AS "\0_month",
        try_cast(regexp_extract(
            lower(COLUMNS(['has_chip', 'card_on_dark_web'])),
            '^[\t-\r\x{85}\pZ]*(yes|no)[\t-\r\x{85}\pZ]*$', 1
        ) AS BOOLEAN) AS "\0_flag"
    FROM raw_cards
)
SELECT row_no,
    list_filter([
        {'name': 'client_id', 'text': n.client_id,
            'is_bad': try_cast(trunc(client_id_number) AS BIGINT) IS NULL},
        {'name': 'card_number', 'text': n.card_number,
            'is_bad': n.card_number <> '' AND card_number_number IS NULL},
        {'name': 'cvv', 'text': n.cvv, 'is_bad': n.cvv <> '' AND cvv_number IS NULL}
    ], lambda c: c.is_bad) AS unreadable,
    try_cast(trunc(id_number) AS BIGINT) AS id,
    try_cast(trunc(client_id_number) AS BIGINT) AS client_id,
    (SELECT label FROM label_readings
        WHERE field = 'card_brand' AND raw_value IS NOT DISTINCT FROM n.card_brand) AS card_brand,
    (SELECT label FROM label_readings
        WHERE field = 'card_type' AND raw_value IS NOT DISTINCT FROM n.card_type) AS card_type,
    trunc(card_number_number)::HUGEINT::VARCHAR AS card_number,
    expires_month AS expires,
    printf('%03d', trunc(cvv_number)::HUGEINT) AS cvv,
    has_chip_flag AS has_chip,
    try_cast(num_cards_issued_number AS INT) AS num_cards_issued,
    (SELECT as_limit FROM money_readings WHERE raw_value IS NOT DISTINCT FROM n.credit_limit)
        AS credit_limit,
    acct_open_date_month AS acct_open_date,
    try_cast(year_pin_last_changed_number AS INT) AS year_pin_last_changed,
    card_on_dark_web_flag AS card_on_dark_web,
    (SELECT label FROM label_readings
        WHERE field = 'issuer_bank_name' AND raw_value = n.issuer_bank_name) AS issuer_bank_name,
    (SELECT label FROM label_readings
        WHERE field = 'issuer_bank_state' AND raw_value = n.issuer_bank_state) AS issuer_bank_state,
    (SELECT label FROM label_readings
        WHERE field = 'issuer_bank_type' AND raw_value = n.issuer_bank_type) AS issuer_bank_type,
    (SELECT label FROM label_readings
        WHERE field = 'issuer_risk_rating' AND raw_value = n.issuer_risk_rating) AS issuer_risk_rating
FROM numbers n
