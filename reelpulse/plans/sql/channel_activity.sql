SELECT date, channel, count(*) AS events, count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices,
  count(*) FILTER (WHERE kafkaTopic = 'movie_play') AS plays
FROM readable GROUP BY ALL
