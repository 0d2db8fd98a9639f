ra_days AS (
  SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM event_log
),
ra_active AS (
  SELECT DISTINCT uuid, strptime(date, '%Y%m%d')::DATE AS day FROM readable
  WHERE pkg = 'tv.app' AND uuid <> '' AND date IN (SELECT strftime(day, '%Y%m%d') FROM ra_days)
),
ra_counts AS (
  SELECT d.day, count(DISTINCT a.uuid) FILTER (WHERE a.day = d.day) AS day_devices,
    count(DISTINCT a.uuid) FILTER (WHERE a.day > d.day - 7) AS week_devices, count(DISTINCT a.uuid) AS month_devices
  FROM ra_days d LEFT JOIN ra_active a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
)
SELECT strftime(day, '%Y%m%d') AS date, day_devices, week_devices, month_devices,
  CASE WHEN month_devices > 0 THEN day_devices / month_devices END AS stickiness FROM ra_counts
