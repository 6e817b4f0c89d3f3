SELECT account_id, billing_zip_code,
       CASE WHEN regexp_full_match(billing_zip_code, '[0-9]+') THEN CAST(billing_zip_code AS BIGINT) ELSE 0 END AS zip_number
FROM accounts
