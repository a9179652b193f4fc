WITH unlisted AS (
    SELECT field, label AS spelling, sum(row_count)::BIGINT AS row_count,
        regexp_replace(lower(label), '[^a-z0-9]', '', 'g') AS folded
    FROM label_spellings
    WHERE status = 'unlisted'
    GROUP BY field, label
)
SELECT DISTINCT ON (field, spelling) field, spelling, row_count, label AS suggested_label,
    levenshtein(folded, regexp_replace(lower(form), '[^a-z0-9]', '', 'g'))::INT AS edits
FROM unlisted
JOIN (SELECT field, label, unnest([spelling, label]) AS form FROM label_aliases) USING (field)
WHERE 3 * edits <= length(folded)
ORDER BY edits, label
