WITH roster AS (
  SELECT DISTINCT name FROM (
    SELECT unnest(regexp_extract_all(who, '(?:[A-Z][a-z]*\.[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+,?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(?:[A-Z][a-z]*\.?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+', 0)) AS name FROM upcoming_concerts WHERE who IS NOT NULL)),
whos AS (SELECT DISTINCT who FROM concerts),
who_names AS (
  SELECT DISTINCT who, name FROM (
    SELECT who, unnest(regexp_extract_all(replace(who, chr(13), ', '), '(?:[A-Z][a-z]*\.[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+,?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(?:[A-Z][a-z]*\.?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+', 0)) AS name
    FROM whos WHERE who IS NOT NULL)),
overlap AS (
  SELECT w.who, CAST(count(r.name) AS INTEGER) AS overlap
  FROM whos w LEFT JOIN who_names n ON n.who = w.who LEFT JOIN roster r ON r.name = n.name
  GROUP BY w.who),
sub_expanded AS (
  SELECT s.account_id, s.season, s.location, COALESCE(o.overlap, 0) AS ov
  FROM subscriptions s
  LEFT JOIN concerts c ON s.season IS NOT DISTINCT FROM c.season AND s.location IS NOT DISTINCT FROM c.location
  LEFT JOIN overlap o ON c.who IS NOT DISTINCT FROM o.who),
key_sum AS (
  SELECT account_id, season, location, CAST(sum(ov) AS BIGINT) AS music_taste FROM sub_expanded
  WHERE account_id IS NOT NULL AND season IS NOT NULL AND location IS NOT NULL
  GROUP BY account_id, season, location),
sub_rows AS (
  SELECT s.account_id, s.season, s.package, s.no_seats, s.location, s.section, s.price_level,
         s.subscription_tier, s.multiple_subs, k.music_taste
  FROM subscriptions s LEFT JOIN key_sum k
    ON s.account_id = k.account_id AND s.season = k.season AND s.location = k.location),
parsed AS (SELECT *, CASE WHEN regexp_matches(price_level, '[0-4]') THEN TRY_CAST(trim(price_level) AS DOUBLE) END AS lvl FROM tickets),
tmean AS (SELECT avg(lvl) AS m FROM parsed),
ticket_rows AS (
  SELECT t.account_id, t.season, t.location, 'None' AS package, 'None' AS section,
         t.multiple_tickets AS multiple_subs, t.no_seats, COALESCE(t.lvl, (SELECT m FROM tmean)) AS price_level,
         0.0 AS subscription_tier, CAST(COALESCE(o.overlap, 0) AS BIGINT) AS music_taste
  FROM parsed t
  JOIN concerts c ON t.season IS NOT DISTINCT FROM c.season AND t."set" IS NOT DISTINCT FROM c."set"
                 AND t.location IS NOT DISTINCT FROM c.location
  LEFT JOIN overlap o ON c.who IS NOT DISTINCT FROM o.who),
purchases AS (
  SELECT account_id, season, location, package, section, multiple_subs, no_seats, price_level,
         subscription_tier, music_taste FROM sub_rows
  UNION ALL
  SELECT account_id, season, location, package, section, multiple_subs, no_seats, price_level,
         subscription_tier, music_taste FROM ticket_rows)
SELECT account_id, CAST(COALESCE(sum(music_taste), 0) AS BIGINT) AS music_taste FROM purchases GROUP BY account_id
