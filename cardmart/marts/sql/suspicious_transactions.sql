SELECT transaction_id, customer_id, card_key, full_date, amount, customer_avg_amount, use_chip,
    errors, card_on_dark_web,
    coalesce(
        if(card_on_dark_web, 'Dark Web Card', NULL),
        if(errors <> 'N/A', 'Transaction Error', NULL),
        if((amount * 100)::BIGINT > limit_cents, 'High Value Outlier', NULL)
    ) AS flag_reason
FROM wide_facts JOIN customer_baselines USING (customer_id)
WHERE date_key IS NOT NULL AND card_key IS NOT NULL AND flag_reason IS NOT NULL
