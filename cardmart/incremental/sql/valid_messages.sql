-- The messages of the change feed that can have an effect, each once.
SELECT DISTINCT cleaned.*, ts, seq, posted_at, change_type
FROM read_payment_rows
WHERE (change_type = 'upsert' AND is_accepted) OR (change_type = 'delete' AND cleaned.id IS NOT NULL)
