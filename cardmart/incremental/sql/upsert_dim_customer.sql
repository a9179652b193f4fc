WITH latest AS (
    SELECT DISTINCT ON (id) id AS customer_id, * EXCLUDE (id, row_no, seq, changed_at, raw_id)
    FROM read_customer_records
    WHERE id IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY changed_at DESC, seq DESC
),
final AS (
    SELECT * EXCLUDE (customer_key) FROM dim_customer ANTI JOIN latest USING (customer_id)
    UNION ALL BY NAME
    FROM latest
),
differing AS (FROM final EXCEPT SELECT * EXCLUDE (customer_key) FROM dim_customer)
SELECT row_number() OVER (ORDER BY d.customer_key NULLS LAST, customer_id) AS customer_key, final.*,
    CASE
        WHEN d.customer_key IS NULL THEN 'inserted'
        ELSE if(customer_id IN (SELECT customer_id FROM differing), 'updated', 'unchanged')
    END AS outcome
FROM final LEFT JOIN dim_customer d USING (customer_id)
