SELECT row_number() OVER (ORDER BY id, card_number NULLS LAST) AS card_key, id AS card_id,
    * EXCLUDE (id)
FROM clean_cards
