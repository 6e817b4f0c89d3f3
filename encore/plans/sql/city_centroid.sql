WITH cz AS (SELECT zipcode, zip_code_type, CASE WHEN city IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(city, '(\pL+|\PL+)', 0), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS city, state, lat, long,
       COALESCE(CAST(decommisioned AS INTEGER), -1) AS decommissioned,
       tax_returns_filed, estimated_population, total_wages
FROM zipcodes)
SELECT city, avg(lat) AS lat, avg(long) AS long FROM cz GROUP BY city
