ta_hourly AS (
  SELECT date_trunc('hour', ts)::TIMESTAMP AS hour, topic, count(*) AS records FROM event_log GROUP BY ALL
),
ta_bounds AS (SELECT min(hour) AS lo, max(hour) AS hi FROM ta_hourly),
ta_grid AS (
  SELECT t.topic, g.hour
  FROM (SELECT DISTINCT topic FROM ta_hourly) t, ta_bounds b,
       LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS hour) g
),
ta_dense AS (
  SELECT g.hour, g.topic, coalesce(h.records, 0) AS records
  FROM ta_grid g LEFT JOIN ta_hourly h ON g.hour = h.hour AND g.topic = h.topic
),
ta_scored AS (
  SELECT *, count(*) OVER w AS n, avg(records) OVER w AS mean, stddev_pop(records) OVER w AS std
  FROM ta_dense
  WINDOW w AS (PARTITION BY topic, hour(hour) ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT hour, topic, records, mean, std, (records - mean) / std AS z
FROM ta_scored WHERE n = 7 AND std > 0 AND abs((records - mean) / std) >= 3
