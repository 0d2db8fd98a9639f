SELECT topic, "partition", "offset", "key", value, ts, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY ts, topic, "partition", "offset") AS rn
  FROM event_log WHERE value IS NOT NULL AND value <> ''
) WHERE rn = 1
