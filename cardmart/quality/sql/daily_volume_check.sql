WITH days AS (
    SELECT full_date, count(id) AS row_count
    FROM dim_date LEFT JOIN clean_transactions ON date = full_date
    GROUP BY full_date
),
compared AS (
    SELECT *, if(count(*) OVER weeks >= 4, median(row_count) OVER weeks, NULL) AS usual_count
    FROM days
    WINDOW weeks AS (
        PARTITION BY isodow(full_date) ORDER BY full_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE
    WHEN row_count = 0 THEN 'empty'
    WHEN abs(row_count - usual_count) > greatest(4 * sqrt(usual_count + 1), usual_count / 4)
        THEN if(row_count < usual_count, 'low', 'high')
    ELSE 'ok'
END AS status
FROM compared
