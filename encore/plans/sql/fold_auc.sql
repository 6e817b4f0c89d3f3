WITH scores AS (
  SELECT t.account_id, t.label, COALESCE(max(a.amount_donated_lifetime), 0) AS score
  FROM train_accounts t LEFT JOIN accounts a USING (account_id) GROUP BY t.account_id, t.label),
cls AS (SELECT label, count(*) AS n, min(account_id) AS first FROM train_accounts GROUP BY label),
cls2 AS (
  SELECT label, n, COALESCE(sum(n) OVER (ORDER BY first, label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM cls),
bounds AS (SELECT label, (floor((s + n - 0 + 4) / 5) - floor((s - 0 + 4) / 5)) AS b0, (floor((s + n - 0 + 4) / 5) - floor((s - 0 + 4) / 5)) + (floor((s + n - 1 + 4) / 5) - floor((s - 1 + 4) / 5)) AS b1, (floor((s + n - 0 + 4) / 5) - floor((s - 0 + 4) / 5)) + (floor((s + n - 1 + 4) / 5) - floor((s - 1 + 4) / 5)) + (floor((s + n - 2 + 4) / 5) - floor((s - 2 + 4) / 5)) AS b2, (floor((s + n - 0 + 4) / 5) - floor((s - 0 + 4) / 5)) + (floor((s + n - 1 + 4) / 5) - floor((s - 1 + 4) / 5)) + (floor((s + n - 2 + 4) / 5) - floor((s - 2 + 4) / 5)) + (floor((s + n - 3 + 4) / 5) - floor((s - 3 + 4) / 5)) AS b3, (floor((s + n - 0 + 4) / 5) - floor((s - 0 + 4) / 5)) + (floor((s + n - 1 + 4) / 5) - floor((s - 1 + 4) / 5)) + (floor((s + n - 2 + 4) / 5) - floor((s - 2 + 4) / 5)) + (floor((s + n - 3 + 4) / 5) - floor((s - 3 + 4) / 5)) + (floor((s + n - 4 + 4) / 5) - floor((s - 4 + 4) / 5)) AS b4 FROM cls2),
ranked AS (SELECT account_id, label, row_number() OVER (PARTITION BY label ORDER BY account_id) - 1 AS rk FROM train_accounts),
folds AS (SELECT r.account_id, r.label, CAST(CASE WHEN rk < b0 THEN 0 WHEN rk < b1 THEN 1 WHEN rk < b2 THEN 2 WHEN rk < b3 THEN 3 ELSE 4 END AS INTEGER) AS fold FROM ranked r JOIN bounds b USING (label)),
sf AS (SELECT s.*, f.fold FROM scores s JOIN folds f USING (account_id)),
per_score AS (
  SELECT fold, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM sf GROUP BY fold, score),
cum AS (
  SELECT *, COALESCE(sum(neg) OVER (PARTITION BY fold ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score),
auc AS (
  SELECT fold, sum(pos) AS positives, sum(neg) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY fold),
rows AS (SELECT fold, count(*) AS rows FROM sf GROUP BY fold)
SELECT a.fold, r.rows, a.positives, a.auc, (SELECT avg(auc) FROM auc) AS mean_auc
FROM auc a JOIN rows r USING (fold)
