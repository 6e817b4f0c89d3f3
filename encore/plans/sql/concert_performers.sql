WITH m AS (SELECT who, regexp_extract_all(replace(who, chr(13), ', '), '(?:[A-Z][a-z]*\.[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+,?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(?:[A-Z][a-z]*\.?[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*)?[A-Z][a-z]+', 0) AS names FROM (SELECT DISTINCT who FROM concerts) WHERE who IS NOT NULL)
SELECT who, CAST(unnest(range(len(names))) AS INTEGER) AS position, unnest(names) AS name FROM m
