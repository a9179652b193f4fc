WITH months AS (SELECT DISTINCT year * 12 + month - 1 AS x FROM dim_date),
series AS (
    SELECT mcc_code, x, ifnull(sum(amount), 0)::DOUBLE AS y
    FROM (
        SELECT mcc_code, unnest((SELECT list(x) FROM months HAVING count(*) >= 24)) AS x
        FROM (SELECT DISTINCT mcc_code FROM wide_facts WHERE mcc_key + date_key IS NOT NULL)
    )
    LEFT JOIN (SELECT mcc_code, year * 12 + month - 1 AS x, amount FROM wide_facts) USING (mcc_code, x)
    GROUP BY ALL
),
centred AS (
    SELECT *, avg(x) OVER season AS mean_x, avg(y) OVER season AS mean_y
    FROM series
    WINDOW season AS (PARTITION BY mcc_code, x % 12)
),
fitted AS (
    SELECT *, regr_slope(y - mean_y, x - mean_x) OVER (PARTITION BY mcc_code) AS slope FROM centred
)
SELECT mcc_code, make_date(x // 12 + 1, x % 12 + 1, 1) AS month_start,
    mean_y + slope * (x + 12 - mean_x) AS forecast_revenue, slope AS monthly_trend
FROM fitted
WHERE x + 12 - (SELECT max(x) FROM months) BETWEEN 1 AND 6
