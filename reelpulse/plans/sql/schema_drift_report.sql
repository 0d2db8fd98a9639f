drift_keys AS (
  SELECT ts, topic, unnest(list_distinct(json_keys(obj))) AS field FROM log_obj WHERE obj IS NOT NULL
)
SELECT field, count(*) AS records, min(ts) AS first_seen, max(ts) AS last_seen, min(topic) AS example_topic
FROM drift_keys
WHERE field NOT IN ('kafkaTopic', 'pkg', 'uuid', 'rectime', 'entry1', 'entry1Id', 'nameId', 'name', 'cid', 'topicId',
  'channel', 'ip', 'bdModel', 'country', 'region', 'city', 'verCode', 'isVip', 'dpi', 'duration', 'playPerc', 'page',
  'prevPage', 'session')
GROUP BY field
