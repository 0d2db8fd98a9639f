cw_last AS (
  SELECT uuid, nameId, name, playPerc, rectime, row_number() OVER (
    PARTITION BY uuid, nameId ORDER BY rectime DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
  FROM readable WHERE kafkaTopic = 'movie_play' AND uuid <> '' AND nameId <> '' AND rectime IS NOT NULL
    AND playPerc BETWEEN 0 AND 100
)
SELECT uuid, nameId, name, playPerc, rectime AS last_time FROM cw_last WHERE rn = 1 AND playPerc < 90
