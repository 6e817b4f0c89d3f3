WITH ca AS (SELECT account_id,
       CASE WHEN regexp_full_match(split_part(COALESCE(billing_zip_code, '0'), '-', 1), '[0-9]+') THEN CAST(split_part(COALESCE(billing_zip_code, '0'), '-', 1) AS BIGINT) ELSE 0 END AS billing_zip_code,
       billing_city, amount_donated_2013, amount_donated_lifetime, no_donations_lifetime,
       CASE WHEN regexp_full_match(split_part(first_donated, '/', 1), '\s*[+-]?[0-9]+\s*') THEN CAST(trim(split_part(first_donated, '/', 1)) AS BIGINT) END AS first_donated
FROM accounts), cz AS (SELECT zipcode, zip_code_type, CASE WHEN city IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(city, '(\pL+|\PL+)', 0), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS city, state, lat, long,
       COALESCE(CAST(decommisioned AS INTEGER), -1) AS decommissioned,
       tax_returns_filed, estimated_population, total_wages
FROM zipcodes)
SELECT t.account_id, t.label, COALESCE(ca.amount_donated_2013, 0) AS amount_donated_2013,
       COALESCE(ca.amount_donated_lifetime, 0) AS amount_donated_lifetime,
       COALESCE(ca.no_donations_lifetime, 0) AS no_donations_lifetime, COALESCE(ca.first_donated, 0) AS first_donated,
       COALESCE(cz.lat, 0) AS lat_account, COALESCE(cz.long, 0) AS long_account,
       COALESCE(cz.decommissioned, -1) AS decommissioned, COALESCE(cz.tax_returns_filed, 0) AS tax_returns_filed,
       COALESCE(cz.estimated_population, 0) AS estimated_population, COALESCE(cz.total_wages, 0) AS total_wages
FROM train_accounts t LEFT JOIN ca USING (account_id) LEFT JOIN cz ON ca.billing_zip_code = cz.zipcode
