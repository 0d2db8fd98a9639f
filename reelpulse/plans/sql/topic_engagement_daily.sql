SELECT date, topicId, any_value(topicTitle) AS topicTitle, any_value(topicType) AS topicType, count(*) AS events,
  count(*) FILTER (WHERE kafkaTopic = 'movie_play') AS plays,
  count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices
FROM readable WHERE topicId IN (SELECT topicId FROM topics) GROUP BY date, topicId
