SELECT code, description, updated_by
FROM read_category_records
WHERE code IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY code)
