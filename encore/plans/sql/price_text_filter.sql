SELECT price_level, CASE WHEN regexp_matches(price_level, '[0-4]') THEN TRY_CAST(trim(price_level) AS DOUBLE) END AS level FROM (SELECT DISTINCT price_level FROM tickets)
