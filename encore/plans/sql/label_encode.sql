SELECT 'package' AS "column", v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT COALESCE(package, 'None') AS v FROM subscriptions) UNION ALL SELECT 'section' AS "column", v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT COALESCE(section, 'None') AS v FROM subscriptions) UNION ALL SELECT 'multiple_subs' AS "column", v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT COALESCE(multiple_subs, 'None') AS v FROM subscriptions)
