SELECT location, CASE location WHEN 'Berkeley Saturday' THEN 'Berkeley' WHEN 'Berkeley Sunday' THEN 'Berkeley'
                 WHEN 'Orange County' THEN 'Orange' WHEN 'Contra Costa' THEN 'Costa' ELSE location END AS recoded FROM (
  SELECT location FROM subscriptions UNION SELECT location FROM tickets) WHERE location IS NOT NULL
