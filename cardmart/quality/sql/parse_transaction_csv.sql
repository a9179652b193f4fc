WITH split AS (
    SELECT file_name, line_no,
        regexp_replace(line, '\r$', '') || ',' AS record,
        regexp_full_match(record, '(("([^"]|"")*"|[^",\r\n]*),){12}') AS well_formed,
        if(well_formed, list_transform(
            regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda text: if(text[1] = '"', replace(text[2:-2], '""', '"'), nullif(text, ''))
        ), NULL) AS f
    FROM transaction_lines
    WHERE line_no <> 1
)
SELECT file_name, line_no, well_formed, f[1] AS id, f[2] AS date, f[3] AS client_id,
    f[4] AS card_id, f[5] AS amount, f[6] AS use_chip, f[7] AS merchant_id, f[8] AS merchant_city,
    f[9] AS merchant_state, f[10] AS zip, f[11] AS mcc, f[12] AS errors
FROM split
