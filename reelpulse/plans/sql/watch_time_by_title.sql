SELECT date, nameId, count(*) AS plays, coalesce(sum(duration), 0)::BIGINT AS total_seconds, avg(duration) AS avg_seconds,
  avg(CASE WHEN playPerc BETWEEN 0 AND 100 THEN playPerc END) AS avg_percent,
  count(*) FILTER (WHERE playPerc BETWEEN 90 AND 100) AS completed
FROM readable WHERE kafkaTopic = 'movie_play' AND nameId <> '' GROUP BY ALL
