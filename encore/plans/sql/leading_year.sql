SELECT account_id, first_donated,
       CASE WHEN regexp_full_match(split_part(first_donated, '/', 1), '\s*[+-]?[0-9]+\s*') THEN CAST(trim(split_part(first_donated, '/', 1)) AS BIGINT) END AS year
FROM accounts
