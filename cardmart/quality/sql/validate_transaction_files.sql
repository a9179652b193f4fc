SELECT file_name,
    count(line_no) AS record_count,
    count(*) FILTER (NOT well_formed) AS malformed,
    count(*) FILTER (well_formed AND NOT has_id) AS missing_id,
    count(*) FILTER (has_id AND NOT is_accepted) AS unreadable,
    count(*) FILTER (is_accepted) AS accepted,
    ifnull(sum(cleaned.amount) FILTER (is_accepted), 0)::DECIMAL(28, 2) AS accepted_amount,
    record_count = accepted + missing_id AS passes_strict
FROM (SELECT DISTINCT file_name FROM transaction_lines)
LEFT JOIN read_payment_rows USING (file_name)
GROUP BY file_name
