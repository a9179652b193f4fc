SELECT transaction_id, card_key, p.client_id, c.client_id AS owner_id, ts, amount,
    (p.client_id <> c.client_id) IS TRUE AS wrong_owner,
    (date_trunc('month', ts) > try_strptime(expires, '%m/%Y')) IS TRUE AS after_expiry,
    (ts < try_strptime(acct_open_date, '%m/%Y')) IS TRUE AS before_opening
FROM dedup_transactions p JOIN dim_card c USING (card_id)
WHERE wrong_owner OR after_expiry OR before_opening
