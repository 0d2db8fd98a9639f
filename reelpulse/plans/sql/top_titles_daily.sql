tt_counts AS (
  SELECT date, nameId, count(*) AS plays, count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices
  FROM readable WHERE kafkaTopic = 'movie_play' AND pkg = 'tv.app' AND nameId <> '' GROUP BY ALL
),
tt_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY plays DESC, nameId ASC)::INTEGER AS rank FROM tt_counts
)
SELECT t.date, t.rank, t.nameId, v.title AS name, t.plays, t.devices
FROM tt_ranked t LEFT JOIN videos v ON v.uuid = t.nameId WHERE t.rank <= 10
