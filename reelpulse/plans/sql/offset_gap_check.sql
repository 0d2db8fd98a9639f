SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
  count(DISTINCT "offset") AS distinct_offsets,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  count(*) - count(DISTINCT "offset") AS repeated
FROM event_log GROUP BY ALL
