SELECT * EXCLUDE (row_no, kept_row_no) FROM usable_card_records WHERE row_no = kept_row_no
