SELECT * EXCLUDE (row_no, seq, changed_at, raw_id)
FROM read_customer_records
WHERE row_no IS NOT NULL AND id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
