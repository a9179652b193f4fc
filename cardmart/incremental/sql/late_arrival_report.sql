SELECT posted_date,
    count(*) AS message_count,
    count(*) FILTER (posted_date - date > 1) AS late_count,
    count(*) FILTER (date_diff('month', date, posted_date) > 0) AS past_month_count,
    ifnull(sum(amount) FILTER (date_diff('month', date, posted_date) > 0), 0)::DECIMAL(28, 2)
        AS past_month_amount,
    median(posted_date - date) AS median_lag_days,
    max(posted_date - date)::INT AS max_lag_days
FROM (
    SELECT DISTINCT seq, posted_at::DATE AS posted_date, cleaned.date, cleaned.amount
    FROM read_payment_rows
    WHERE change_type = 'upsert' AND is_accepted AND ts IS NOT NULL
)
GROUP BY posted_date
