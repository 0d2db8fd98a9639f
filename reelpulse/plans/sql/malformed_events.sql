SELECT topic, "partition", "offset", batch_id, value, reason FROM (
  SELECT topic, "partition", "offset", batch_id, value,
    CASE WHEN value IS NULL OR value = 'null' THEN 'null'
         WHEN value = '' THEN 'empty'
         WHEN NOT json_valid(value) THEN 'bad_json'
         WHEN obj IS NULL THEN 'not_object'
         WHEN corrupt THEN 'bad_rectime' END AS reason
  FROM log_flagged
) WHERE reason IS NOT NULL
