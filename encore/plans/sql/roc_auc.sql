WITH scores AS (
  SELECT t.account_id, t.label, COALESCE(max(a.amount_donated_lifetime), 0) AS score
  FROM train_accounts t LEFT JOIN accounts a USING (account_id) GROUP BY t.account_id, t.label),
per_score AS (
  SELECT  score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM scores GROUP BY  score),
cum AS (
  SELECT *, COALESCE(sum(neg) OVER ( ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score),
auc AS (
  SELECT  sum(pos) AS positives, sum(neg) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum )
SELECT positives, negatives, auc FROM auc
