WITH active AS (SELECT DISTINCT account_id, season FROM subscriptions WHERE season IS NOT NULL),
seasons AS (SELECT season, row_number() OVER (ORDER BY season) AS place FROM (SELECT DISTINCT season FROM active)),
cohorts AS (SELECT account_id, min(season) AS cohort FROM active GROUP BY account_id)
SELECT c.cohort, s.season, CAST(s.place - f.place AS INTEGER) AS seasons_since, count(*) AS cohort_size,
       count(n.season) AS subscribers,
       count(*) FILTER (b.season IS NOT NULL AND n.season IS NULL) AS lapsed,
       count(*) FILTER (b.season IS NULL AND n.season IS NOT NULL AND s.place > f.place) AS returned,
       count(n.season) / count(*) AS retention
FROM cohorts c JOIN seasons f ON f.season = c.cohort JOIN seasons s ON s.place >= f.place
LEFT JOIN seasons p ON p.place = s.place - 1
LEFT JOIN active n ON n.account_id = c.account_id AND n.season = s.season
LEFT JOIN active b ON b.account_id = c.account_id AND b.season = p.season
GROUP BY c.cohort, s.season, s.place, f.place
