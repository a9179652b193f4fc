SELECT * EXCLUDE (ts) FROM timed_transactions
