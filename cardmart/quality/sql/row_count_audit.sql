WITH counts(source, counts) AS (VALUES
    ('transactions', [
        (SELECT count(*) FROM raw_transactions), (SELECT count(*) FROM clean_transactions),
        (SELECT count(*) FROM clean_transactions), (SELECT count(*) FROM wide_facts)]),
    ('users', [
        (SELECT count(*) FROM raw_users),
        (SELECT count(id) FROM read_customer_records WHERE row_no IS NOT NULL),
        (SELECT count(*) FROM clean_users), (SELECT count(*) FROM dim_customer)]),
    ('cards', [
        (SELECT count(*) FROM raw_cards), (SELECT count(*) FROM usable_card_records),
        (SELECT count(*) FROM clean_cards), (SELECT count(*) FROM dim_card)]),
    ('mcc', [
        (SELECT count(*) FROM raw_mcc), (SELECT count(code) FROM read_category_records),
        (SELECT count(*) FROM clean_mcc), (SELECT count(*) FROM dim_mcc)])
)
SELECT source, ['loaded', 'usable', 'cleaned', 'curated'][i] AS stage, counts[i] AS row_count,
    counts[i] - counts[i - 1] AS row_change
FROM (SELECT *, unnest([1, 2, 3, 4]) AS i FROM counts)
