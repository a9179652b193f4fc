SELECT date AS business_date, merchant_id, count(*) AS total_transactions,
    count(*) FILTER (amount < 0) AS refund_count,
    ifnull(sum(amount), 0)::DECIMAL(28, 2) AS net_revenue
FROM valid_messages m
WHERE change_type = 'upsert' AND posted_at < date + 2
    AND date + 2 <= (SELECT max(posted_at) FROM transaction_updates)
    AND NOT EXISTS (
        FROM valid_messages later
        WHERE later.id = m.id AND later.posted_at < m.date + 2
            AND (later.posted_at, later.seq) > (m.posted_at, m.seq)
    )
GROUP BY ALL
