-- The column profile, with the true number of distinct values in place of the estimate.
SELECT 'raw_' || source AS table_name, column_name,
    count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, '[\t-\r\x{85}\pZ]*')) AS blank_count,
    count(*) FILTER (
        regexp_matches(value, '^[\t-\r\x{85}\pZ]|[\t-\r\x{85}\pZ]$')
        AND regexp_matches(value, '[^\t-\r\x{85}\pZ]')
    ) AS padded_count,
    count(*) FILTER (regexp_full_match(
        value, '[\t-\r\x{85}\pZ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r\x{85}\pZ]*'
    )) AS number_count,
    max(length(value))::INT AS max_length,
    count(DISTINCT value) AS distinct_count
FROM raw_cells
GROUP BY ALL
