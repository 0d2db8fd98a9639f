shared_days AS (
  SELECT uuid, ts::DATE AS day, count(*) AS events, count(DISTINCT ip) AS ips, count(DISTINCT bdModel) AS models,
    count(DISTINCT channel) AS channels
  FROM decoded WHERE NOT corrupt AND uuid <> '' GROUP BY ALL
)
SELECT * FROM shared_days WHERE ips >= 20 OR models >= 3 OR channels >= 3
