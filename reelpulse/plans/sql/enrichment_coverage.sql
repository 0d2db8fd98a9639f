SELECT date, count(*) AS events,
  count(*) FILTER (WHERE lookupId IS NOT NULL AND videoHit) AS video_hits,
  count(*) FILTER (WHERE lookupId IS NOT NULL AND NOT videoHit) AS video_misses,
  count(*) FILTER (WHERE topicId <> '' AND topicHit) AS topic_hits,
  count(*) FILTER (WHERE topicId <> '' AND NOT topicHit) AS topic_misses
FROM readable GROUP BY date
