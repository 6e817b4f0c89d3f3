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
  GROUP BY w.who)
SELECT who, overlap FROM overlap
