WITH sales AS (
    SELECT mcc_code, year, merchant_id, sum(amount) AS revenue
    FROM wide_facts
    WHERE amount > 0 AND date_key + merchant_key + mcc_key IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(revenue) OVER market AS gross, revenue / gross AS share,
        row_number() OVER (market ORDER BY revenue DESC, merchant_id) AS place,
        sum(revenue) OVER (market ORDER BY revenue DESC, merchant_id) AS so_far
    FROM sales
    WINDOW market AS (PARTITION BY mcc_code, year)
)
SELECT mcc_code, year, gross::DECIMAL(28, 2) AS gross_revenue, count(*) AS merchant_count,
    arg_min(merchant_id, place) AS top_merchant_id, max(share) AS top_share,
    sum(share * share) AS concentration,
    min(place) FILTER (so_far >= gross * 0.8) AS merchants_for_80_pct
FROM ranked
GROUP BY mcc_code, year, gross
