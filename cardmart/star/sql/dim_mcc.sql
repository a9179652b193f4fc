SELECT row_number() OVER (ORDER BY code) AS mcc_key, code AS mcc_code, description FROM clean_mcc
