WITH charged AS (
    SELECT card_key, date_trunc('month', full_date)::DATE AS month_start, credit_limit, full_date,
        amount, sum(amount) OVER (PARTITION BY card_key, year, month ORDER BY full_date) AS at_day_end
    FROM wide_facts JOIN dim_card USING (card_key)
    WHERE card_type = 'Credit' AND credit_limit > 0 AND amount IS NOT NULL AND date_key IS NOT NULL
)
SELECT card_key, month_start, credit_limit,
    sum(amount)::DECIMAL(28, 2) AS net_spend,
    ((net_spend * 10000000)::HUGEINT // (credit_limit::DECIMAL(28, 2) * 100)::HUGEINT * 0.001)
        ::DECIMAL(18, 2) AS utilization_pct,
    min(full_date) FILTER (at_day_end > credit_limit) AS over_limit_date
FROM charged
GROUP BY card_key, month_start, credit_limit
