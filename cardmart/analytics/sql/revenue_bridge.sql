WITH sides AS (
    SELECT mcc AS mcc_code, t.client_id, ifnull(amount, 0) AS amount, year(date)::INT AS own_year,
        own_year + unnest([0, 1]) AS year
    FROM clean_transactions t LEFT JOIN dim_card USING (card_id)
    WHERE mcc IN (SELECT code FROM clean_mcc)
),
judged AS (
    SELECT *, if(own_year = year, amount, -amount) AS change,
        if(client_id IS NULL, NULL, min(own_year) OVER customer = year) AS is_new,
        if(client_id IS NULL, NULL, max(own_year) OVER customer < year) AS is_lost
    FROM sides
    WHERE year IN (SELECT year FROM dim_date) AND year - 1 IN (SELECT year FROM dim_date)
    WINDOW customer AS (PARTITION BY mcc_code, client_id, year)
)
SELECT mcc_code, year,
    sum(if(own_year < year, amount, 0))::DECIMAL(28, 2) AS prior_year_revenue,
    sum(if(is_new, change, 0))::DECIMAL(28, 2) AS from_new_customers,
    sum(if(is_lost, change, 0))::DECIMAL(28, 2) AS from_lost_customers,
    sum(if(NOT is_new AND NOT is_lost, change, 0))::DECIMAL(28, 2) AS from_retained_customers,
    sum(if(client_id IS NULL, change, 0))::DECIMAL(28, 2) AS without_customer,
    sum(if(own_year = year, amount, 0))::DECIMAL(28, 2) AS net_revenue
FROM judged
GROUP BY ALL
