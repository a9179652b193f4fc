-- The fact table but for transaction_key, whose values may fall to the facts in any order.
SELECT transaction_id, date_key, customer_key, card_key, merchant_key, mcc_key, amount, is_refund,
    use_chip, zip, errors
FROM wide_facts
