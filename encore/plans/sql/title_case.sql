SELECT city, array_to_string(list_transform(regexp_extract_all(city, '(\pL+|\PL+)', 0), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS title FROM (SELECT DISTINCT city FROM zipcodes WHERE city IS NOT NULL)
