WITH RECURSIVE found(customer_id, hops, nearest_source_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id
    FROM dim_customer SEMI JOIN dim_card ON client_id = customer_id AND card_on_dark_web
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_source_id)
    FROM found JOIN customer_links ON a = customer_id
    WHERE b NOT IN (SELECT customer_id FROM recurring.found)
    GROUP BY b
)
FROM found
