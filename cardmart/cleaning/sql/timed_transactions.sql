SELECT cleaned.*, ts FROM read_payment_rows WHERE origin = 'raw_transactions' AND is_accepted
