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
         subscription_tier, music_taste FROM ticket_rows),
cz AS (SELECT zipcode, zip_code_type, CASE WHEN city IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(city, '(\pL+|\PL+)', 0), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS city, state, lat, long,
       COALESCE(CAST(decommisioned AS INTEGER), -1) AS decommissioned,
       tax_returns_filed, estimated_population, total_wages
FROM zipcodes),
centroid AS (SELECT city, avg(lat) AS lat, avg(long) AS long FROM cz GROUP BY city),
geo AS (
  SELECT p.*, c.lat, c.long FROM (SELECT *, CASE location WHEN 'Berkeley Saturday' THEN 'Berkeley' WHEN 'Berkeley Sunday' THEN 'Berkeley'
                 WHEN 'Orange County' THEN 'Orange' WHEN 'Contra Costa' THEN 'Costa' ELSE location END AS town FROM purchases) p
  LEFT JOIN centroid c ON c.city = p.town),
lat_mode AS (SELECT lat FROM geo WHERE lat IS NOT NULL GROUP BY lat ORDER BY count(*) DESC, lat LIMIT 1),
long_mode AS (SELECT long FROM geo WHERE long IS NOT NULL GROUP BY long ORDER BY count(*) DESC, long LIMIT 1),
means AS (SELECT avg(no_seats) AS seats, avg(price_level) AS price, avg(subscription_tier) AS tier FROM purchases),
filled AS (
  SELECT account_id, town,
         COALESCE(package, 'None') AS package, COALESCE(section, 'None') AS section,
         COALESCE(multiple_subs, 'None') AS multiple_subs,
         COALESCE(no_seats, (SELECT seats FROM means)) AS no_seats,
         COALESCE(price_level, (SELECT price FROM means)) AS price_level,
         COALESCE(subscription_tier, (SELECT tier FROM means)) AS subscription_tier,
         COALESCE(lat, (SELECT lat FROM lat_mode)) AS lat, COALESCE(long, (SELECT long FROM long_mode)) AS long,
         music_taste
  FROM geo),m_package AS (
  SELECT account_id, package FROM (
    SELECT account_id, package, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, package) AS rn
    FROM filled GROUP BY account_id, package) WHERE rn = 1),
m_section AS (
  SELECT account_id, section FROM (
    SELECT account_id, section, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, section) AS rn
    FROM filled GROUP BY account_id, section) WHERE rn = 1),
m_multiple_subs AS (
  SELECT account_id, multiple_subs FROM (
    SELECT account_id, multiple_subs, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, multiple_subs) AS rn
    FROM filled GROUP BY account_id, multiple_subs) WHERE rn = 1),
m_lat AS (
  SELECT account_id, lat FROM (
    SELECT account_id, lat, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, lat) AS rn
    FROM filled GROUP BY account_id, lat) WHERE rn = 1),
m_long AS (
  SELECT account_id, long FROM (
    SELECT account_id, long, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, long) AS rn
    FROM filled GROUP BY account_id, long) WHERE rn = 1),
profile AS (
  SELECT a.account_id, a.purchase_count, mp.package, a.no_seats, ms.section, mm.multiple_subs, a.price_level,
         a.subscription_tier, mla.lat AS lat_sub, mlo.long AS long_sub, a.music_taste
  FROM (SELECT account_id, count(*) AS purchase_count, avg(no_seats) AS no_seats, avg(price_level) AS price_level,
               avg(subscription_tier) AS subscription_tier, CAST(COALESCE(sum(music_taste), 0) AS BIGINT) AS music_taste
        FROM filled GROUP BY account_id) a
  JOIN m_package mp USING (account_id) JOIN m_section ms USING (account_id)
  JOIN m_multiple_subs mm USING (account_id) JOIN m_lat mla USING (account_id) JOIN m_long mlo USING (account_id))
SELECT * FROM profile
