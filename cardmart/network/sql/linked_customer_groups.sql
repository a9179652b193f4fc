WITH RECURSIVE reachable AS (
    SELECT customer_id, customer_id AS other FROM dim_customer
    UNION
    SELECT customer_id, b FROM reachable JOIN customer_links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM customer_links WHERE a = customer_id) AS link_count
FROM reachable
GROUP BY customer_id
