SELECT session, min(uuid) AS uuid, count(DISTINCT uuid) AS devices, min(rectime) AS start_ms, max(rectime) AS end_ms,
  count(*) AS events, count(*) FILTER (WHERE kafkaTopic = 'movie_play') AS plays, count(DISTINCT page) AS pages
FROM decoded WHERE NOT corrupt AND session <> '' GROUP BY session
