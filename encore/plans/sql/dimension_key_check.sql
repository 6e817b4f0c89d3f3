SELECT 'accounts' AS "table", account_id AS key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM accounts GROUP BY ALL) GROUP BY account_id HAVING sum(n) > 1
UNION ALL
SELECT 'zipcodes', CAST(zipcode AS VARCHAR), CAST(sum(n) AS BIGINT), count(*)
FROM (SELECT *, count(*) AS n FROM zipcodes GROUP BY ALL) GROUP BY zipcode HAVING sum(n) > 1
