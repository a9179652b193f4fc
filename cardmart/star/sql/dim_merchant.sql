WITH usual AS (
    SELECT merchant_id, merchant_city, merchant_state
    FROM clean_transactions
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id, merchant_city, merchant_state
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id ORDER BY count(*) DESC, merchant_city NULLS LAST, merchant_state
    ) = 1
)
SELECT row_number() OVER (ORDER BY merchant_id) AS merchant_key, * FROM usual
