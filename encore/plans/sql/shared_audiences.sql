WITH names AS (
  SELECT DISTINCT who, unnest(regexp_extract_all(replace(who, chr(13), ', '), '(?:[A-Z][a-z]*\.[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+,?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(?:[A-Z][a-z]*\.?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+', 0)) AS name FROM concerts WHERE who IS NOT NULL),
heard AS (
  SELECT t.account_id, c.season, c."set", c.location, c.who FROM tickets t JOIN concerts c
    ON t.season IS NOT DISTINCT FROM c.season AND t."set" IS NOT DISTINCT FROM c."set" AND t.location IS NOT DISTINCT FROM c.location
  UNION
  SELECT s.account_id, c.season, c."set", c.location, c.who FROM subscriptions s JOIN concerts c
    ON s.season IS NOT DISTINCT FROM c.season AND s.location IS NOT DISTINCT FROM c.location),
listened AS (SELECT DISTINCT account_id, name FROM heard JOIN names USING (who)),
audiences AS (SELECT name, count(*) AS patrons FROM listened GROUP BY name),
pairs AS (
  SELECT x.name AS a, y.name AS b, count(*) AS shared FROM listened x JOIN listened y ON x.account_id = y.account_id AND x.name < y.name
  GROUP BY x.name, y.name)
SELECT a AS performer_a, b AS performer_b, x.patrons AS patrons_a, y.patrons AS patrons_b, shared,
       shared * (SELECT count(DISTINCT account_id) FROM listened) / (x.patrons * y.patrons) AS lift,
       EXISTS (SELECT 1 FROM names m JOIN names n USING (who) WHERE m.name = a AND n.name = b) AS played_together
FROM pairs JOIN audiences x ON x.name = a JOIN audiences y ON y.name = b
