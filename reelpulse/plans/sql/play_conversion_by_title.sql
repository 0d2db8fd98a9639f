pcv_rows AS (
  SELECT * FROM readable WHERE pkg = 'tv.app' AND nameId <> '' AND kafkaTopic IN ('movie_click', 'movie_play')
),
pcv_dev AS (
  SELECT nameId, uuid,
    min(rectime) FILTER (WHERE kafkaTopic = 'movie_click') AS first_click,
    max(rectime) FILTER (WHERE kafkaTopic = 'movie_play') AS last_play,
    count(*) FILTER (WHERE kafkaTopic = 'movie_click') AS clicks
  FROM pcv_rows WHERE uuid <> '' GROUP BY ALL
),
pcv_title AS (
  SELECT nameId, count(*) FILTER (WHERE kafkaTopic = 'movie_click') AS clicks,
    count(*) FILTER (WHERE kafkaTopic = 'movie_play') AS plays
  FROM pcv_rows GROUP BY nameId
),
pcv_conv AS (
  SELECT nameId, count(*) FILTER (WHERE clicks > 0) AS clickers,
    count(*) FILTER (WHERE clicks > 0 AND last_play >= first_click) AS converted
  FROM pcv_dev GROUP BY nameId
)
SELECT t.nameId, t.clicks, t.plays, coalesce(c.clickers, 0) AS clickers, coalesce(c.converted, 0) AS converted,
  CASE WHEN coalesce(c.clickers, 0) > 0 THEN c.converted::DOUBLE / c.clickers END AS conversion
FROM pcv_title t LEFT JOIN pcv_conv c ON t.nameId = c.nameId
