SELECT grouping(age_band, employment_status, education_level)::INT AS rolled_up,
    age_band, employment_status, education_level,
    count(*) AS customer_count,
    sum(lifetime_spend)::DECIMAL(28, 2) AS total_spend,
    ((total_spend * 1000)::HUGEINT // count(lifetime_spend) * 0.001)::DECIMAL(18, 2) AS avg_spend,
    median(lifetime_spend::DOUBLE) AS median_spend
FROM (SELECT *, (floor(current_age / 10) * 10)::INT AS age_band FROM customer_ltv)
GROUP BY CUBE (age_band, employment_status, education_level)
HAVING count(*) > 0
