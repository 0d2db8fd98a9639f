SELECT topic, ts::DATE AS day, count(*) AS records,
  count(*) - count(DISTINCT "partition"::VARCHAR || ':' || "offset"::VARCHAR) AS archived_twice,
  count(DISTINCT CASE WHEN value IS NOT NULL THEN "partition"::VARCHAR || ':' || "offset"::VARCHAR END)
    - count(DISTINCT value) AS resent
FROM event_log GROUP BY ALL
