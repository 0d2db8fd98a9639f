ss_rows AS (
  SELECT DISTINCT topic, "partition", "offset", uuid, rectime, kafkaTopic
  FROM decoded WHERE NOT corrupt AND uuid <> '' AND rectime IS NOT NULL
),
ss_marked AS (
  SELECT *, CASE WHEN lag(rectime) OVER w IS NULL OR rectime - lag(rectime) OVER w > 1800000 THEN 1 ELSE 0 END AS starts
  FROM ss_rows WINDOW w AS (PARTITION BY uuid ORDER BY rectime, topic, "partition", "offset")
),
ss_numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY uuid ORDER BY rectime, topic, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM ss_marked
)
SELECT uuid, make_timestamp(min(rectime) * 1000) AS session_start,
  make_timestamp((max(rectime) + 1800000) * 1000) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE kafkaTopic = 'movie_play') AS plays
FROM ss_numbered GROUP BY uuid, sid
