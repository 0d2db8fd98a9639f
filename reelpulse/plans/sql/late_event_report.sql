late_rows AS (
  SELECT ts::DATE AS arrival_day, kafkaTopic, epoch_us(ts) // 1000 - rectime AS lateness,
    CAST(epoch_ms(rectime) AS DATE) AS client_day
  FROM decoded WHERE NOT corrupt AND rectime IS NOT NULL
)
SELECT arrival_day, kafkaTopic,
  count(*) FILTER (WHERE lateness < 0) AS early,
  count(*) FILTER (WHERE lateness BETWEEN 0 AND 59999) AS on_time,
  count(*) FILTER (WHERE lateness BETWEEN 60000 AND 3599999) AS minutes,
  count(*) FILTER (WHERE lateness BETWEEN 3600000 AND 86399999) AS hours,
  count(*) FILTER (WHERE lateness >= 86400000) AS days,
  count(*) FILTER (WHERE client_day IS DISTINCT FROM arrival_day) AS other_day,
  max(lateness) AS max_lateness_ms
FROM late_rows GROUP BY ALL
