SELECT ip, count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices, count(*) AS events,
  min(ts) AS first_seen, max(ts) AS last_seen
FROM decoded WHERE NOT corrupt AND ip IS NOT NULL GROUP BY ip
HAVING count(DISTINCT uuid) FILTER (WHERE uuid <> '') >= 2
