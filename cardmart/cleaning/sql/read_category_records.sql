-- Every record of the category list, cleaned. The code is null unless it is purely digits.
SELECT row_no,
    try_cast(regexp_extract(
        regexp_replace(replace(code, '"', ''), 'mcc', '', 'gi'),
        '^[\t-\r\x{85}\pZ]*([0-9]+)[\t-\r\x{85}\pZ]*$', 1
    ) AS BIGINT) AS code,
    if(description IS NULL, NULL, replace(ifnull(array_to_string(list_transform(
        regexp_extract_all(
            regexp_replace(description, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
            '\pL+|\PL+'
        ),
        lambda run: upper(run[1]) || lower(run[2:])
    ), ''), ''), '''S ', '''s ')) AS description,
    updated_by
FROM raw_mcc
