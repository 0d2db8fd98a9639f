SELECT cat, area, "year" - ("year" % 10) AS decade, count(*) AS plays,
  count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices, count(DISTINCT nameId) AS videos
FROM readable WHERE kafkaTopic = 'movie_play' AND nameId IN (SELECT uuid FROM videos) GROUP BY ALL
