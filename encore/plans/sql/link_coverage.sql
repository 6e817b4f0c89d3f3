SELECT 'ticket_programme' AS link, count(*) AS "rows", count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs
FROM (SELECT (SELECT count(*) FROM concerts t WHERE s.season IS NOT DISTINCT FROM t.season AND s.location IS NOT DISTINCT FROM t.location AND s."set" IS NOT DISTINCT FROM t."set") AS n FROM tickets s)
UNION ALL
SELECT 'subscription_programme' AS link, count(*) AS "rows", count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs
FROM (SELECT (SELECT count(*) FROM concerts t WHERE s.season IS NOT DISTINCT FROM t.season AND s.location IS NOT DISTINCT FROM t.location) AS n FROM subscriptions s)
UNION ALL
SELECT 'ticket_account' AS link, count(*) AS "rows", count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs
FROM (SELECT (SELECT count(*) FROM accounts t WHERE s.account_id = t.account_id) AS n FROM tickets s)
UNION ALL
SELECT 'subscription_account' AS link, count(*) AS "rows", count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs
FROM (SELECT (SELECT count(*) FROM accounts t WHERE s.account_id = t.account_id) AS n FROM subscriptions s)
UNION ALL
SELECT 'train_account' AS link, count(*) AS "rows", count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs
FROM (SELECT (SELECT count(*) FROM accounts t WHERE s.account_id = t.account_id) AS n FROM train_accounts s)
UNION ALL
SELECT 'test_account' AS link, count(*) AS "rows", count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs
FROM (SELECT (SELECT count(*) FROM accounts t WHERE s.id = t.account_id) AS n FROM test_accounts s)
UNION ALL
SELECT 'template_test' AS link, count(*) AS "rows", count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs
FROM (SELECT (SELECT count(*) FROM test_accounts t WHERE s.id = t.id) AS n FROM submission_template s)
UNION ALL
SELECT 'account_zip' AS link, count(*) AS "rows", count(*) FILTER (n = 0) AS unmatched,
       count(*) FILTER (n > 1) AS multiplied, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs
FROM (SELECT (SELECT count(*) FROM zipcodes t WHERE t.zipcode = CASE WHEN regexp_full_match(split_part(COALESCE(s.billing_zip_code, '0'), '-', 1), '[0-9]+') THEN CAST(split_part(COALESCE(s.billing_zip_code, '0'), '-', 1) AS BIGINT) ELSE 0 END) AS n FROM accounts s)
