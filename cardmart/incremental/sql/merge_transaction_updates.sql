WITH deciding AS (
    SELECT DISTINCT ON (cleaned.id) cleaned.*, seq AS last_seq, change_type
    FROM read_payment_rows
    WHERE (change_type = 'upsert' AND is_accepted) OR (change_type = 'delete' AND cleaned.id IS NOT NULL)
    ORDER BY seq DESC
)
SELECT *, NULL::BIGINT AS last_seq FROM clean_transactions ANTI JOIN deciding USING (id)
UNION ALL
SELECT * EXCLUDE (change_type) FROM deciding WHERE change_type = 'upsert'
