SELECT account_id,
       CASE WHEN regexp_full_match(split_part(COALESCE(billing_zip_code, '0'), '-', 1), '[0-9]+') THEN CAST(split_part(COALESCE(billing_zip_code, '0'), '-', 1) AS BIGINT) ELSE 0 END AS billing_zip_code,
       billing_city, amount_donated_2013, amount_donated_lifetime, no_donations_lifetime,
       CASE WHEN regexp_full_match(split_part(first_donated, '/', 1), '\s*[+-]?[0-9]+\s*') THEN CAST(trim(split_part(first_donated, '/', 1)) AS BIGINT) END AS first_donated
FROM accounts
