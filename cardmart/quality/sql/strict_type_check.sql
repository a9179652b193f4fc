WITH checked AS (
    SELECT origin AS table_name,
        ['id', 'date', 'client_id', 'card_id', 'amount', 'merchant_id', 'mcc'] AS columns,
        [{'name': c.name, 'text': c.text} FOR c IN unreadable] AS bad
    FROM read_payment_rows
    WHERE has_id AND origin <> 'transaction_lines'
    UNION ALL
    SELECT if(row_no IS NULL, 'user_updates', 'raw_users'), ['id'],
        if(id IS NULL, [{'name': 'id', 'text': raw_id}], [])
    FROM read_customer_records
    WHERE raw_id IS NOT NULL
    UNION ALL
    SELECT 'raw_cards', ['client_id', 'card_number', 'cvv'],
        [{'name': c.name, 'text': c.text} FOR c IN unreadable]
    FROM read_card_records
    WHERE id IS NOT NULL
),
cells AS (
    SELECT *, list_filter(bad, lambda c: c.name = column_name)[1] AS failure
    FROM (SELECT table_name, unnest(columns) AS column_name, bad FROM checked)
)
SELECT table_name, column_name, count(*) AS rows_checked, count(failure) AS bad_count,
    min(failure.text) AS lowest_bad_value,
    sum(count(failure)) OVER (PARTITION BY table_name) = 0 AS table_passes
FROM cells
GROUP BY table_name, column_name
