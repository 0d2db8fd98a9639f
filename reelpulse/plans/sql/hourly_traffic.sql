SELECT date_trunc('hour', ts) AS hour, topic, count(*) AS records,
  count(DISTINCT "partition"::VARCHAR || ':' || "offset"::VARCHAR) AS distinct_records,
  count(*) FILTER (WHERE corrupt) AS corrupt,
  count(DISTINCT uuid) FILTER (WHERE NOT corrupt AND uuid <> '') AS devices
FROM decoded GROUP BY ALL
