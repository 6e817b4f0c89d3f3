WITH past_names AS (
  SELECT DISTINCT who, unnest(regexp_extract_all(replace(who, chr(13), ', '), '(?:[A-Z][a-z]*\.[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+,?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(?:[A-Z][a-z]*\.?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+', 0)) AS name FROM concerts WHERE who IS NOT NULL),
coming AS (SELECT DISTINCT "set", unnest(regexp_extract_all(who, '(?:[A-Z][a-z]*\.[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+,?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(?:[A-Z][a-z]*\.?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+', 0)) AS name FROM upcoming_concerts WHERE who IS NOT NULL),
heard AS (
  SELECT t.account_id, c.season, c."set", c.location, c.who FROM tickets t JOIN concerts c
    ON t.season IS NOT DISTINCT FROM c.season AND t."set" IS NOT DISTINCT FROM c."set" AND t.location IS NOT DISTINCT FROM c.location
  UNION
  SELECT s.account_id, c.season, c."set", c.location, c.who FROM subscriptions s JOIN concerts c
    ON s.season IS NOT DISTINCT FROM c.season AND s.location IS NOT DISTINCT FROM c.location)
SELECT h.account_id, u."set", count(DISTINCT u.name) AS performers_heard,
       count(DISTINCT {'season': h.season, 'set': h."set", 'location': h.location}) AS programmes_heard, max(h.season) AS last_season
FROM heard h JOIN past_names n USING (who) JOIN coming u ON u.name = n.name
GROUP BY h.account_id, u."set"
