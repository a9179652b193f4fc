WITH RECURSIVE visits AS (
    SELECT DISTINCT {'type': 'card', 'id': card_id} AS a, {'type': 'merchant', 'id': merchant_id} AS b
    FROM clean_transactions
    WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL
),
edges AS MATERIALIZED (FROM visits UNION ALL SELECT b, a FROM visits),
nodes AS MATERIALIZED (
    SELECT node, degree, if(is_seed, 1 / count(*) FILTER (is_seed) OVER (), 0) AS base
    FROM (
        SELECT a AS node, count(*) AS degree,
            a.type = 'card' AND a.id IN (SELECT card_id FROM dim_card WHERE card_on_dark_web) AS is_seed
        FROM edges
        GROUP BY a
    )
),
scores AS (
    SELECT 0 AS step, node, degree, base AS score FROM nodes
    UNION ALL
    SELECT step + 1, n.node, n.degree, 0.15 * n.base + 0.85 * sum(s.score / s.degree)
    FROM scores s JOIN edges ON a = s.node JOIN nodes n ON n.node = b
    WHERE step < 20
    GROUP BY step, n.node, n.degree, n.base
)
SELECT node.type AS node_type, node.id AS node_id, degree, score AS risk_score
FROM scores
WHERE step = 20
