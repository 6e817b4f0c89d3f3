SELECT s.*, c.who
FROM subscriptions s LEFT JOIN concerts c
  ON s.season IS NOT DISTINCT FROM c.season AND s.location IS NOT DISTINCT FROM c.location
