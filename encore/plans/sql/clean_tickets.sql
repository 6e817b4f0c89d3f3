WITH parsed AS (SELECT *, CASE WHEN regexp_matches(price_level, '[0-4]') THEN TRY_CAST(trim(price_level) AS DOUBLE) END AS lvl FROM tickets), tmean AS (SELECT avg(lvl) AS m FROM parsed)
SELECT account_id, COALESCE(lvl, (SELECT m FROM tmean)) AS price_level, no_seats, marketing_source, season, location,
       "set", multiple_tickets
FROM parsed
