sl_windows AS (
  SELECT date_trunc('minute', ts) - to_minutes(k) AS window_start, uuid
  FROM decoded, range(0, 5) r(k) WHERE NOT corrupt AND uuid <> ''
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(DISTINCT uuid) AS devices, count(*) AS events
FROM sl_windows GROUP BY window_start
