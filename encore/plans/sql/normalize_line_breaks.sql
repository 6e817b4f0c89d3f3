SELECT who, replace(who, chr(13), ', ') AS normalized FROM (SELECT DISTINCT who FROM concerts WHERE who IS NOT NULL)
