wp_rows AS (
  SELECT batch_id, rectime, cid FROM readable
  WHERE kafkaTopic = 'movie_play' AND pkg = 'tv.app' AND rectime IS NOT NULL
),
wp_batches AS (SELECT batch_id, max(rectime) AS m FROM wp_rows GROUP BY batch_id),
wp_marks AS (
  SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM wp_batches
),
wp_kept AS (
  SELECT r.rectime - (((r.rectime % 600000) + 600000) % 600000) AS ws, r.cid
  FROM wp_rows r JOIN wp_marks w ON r.batch_id = w.batch_id
  WHERE w.seen IS NULL OR r.rectime > w.seen - 3600000
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end, cid,
  count(*) AS plays
FROM wp_kept GROUP BY ws, cid
