WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE item_id IS NOT NULL),
phrases AS (
    SELECT doc_id, item_id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest(list_transform(
            range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' ')
        )) AS phrase
    FROM texts JOIN lengths ON n > 0 AND (doc_id IS NOT NULL OR n = least(len(words), 10))
),
hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS place
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE d.doc_id IS NOT NULL AND i.item_id IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(ifnull(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
