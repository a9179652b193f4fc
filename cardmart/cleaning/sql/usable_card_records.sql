SELECT * EXCLUDE (unreadable), max(row_no) OVER (PARTITION BY card_number) AS kept_row_no
FROM read_card_records
WHERE id IS NOT NULL AND len(unreadable) = 0
