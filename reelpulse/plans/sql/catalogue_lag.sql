cl_listed AS (SELECT uuid, min(loaded_at) AS loaded_at FROM catalogue_additions GROUP BY uuid),
cl_lookups AS (
  SELECT l.lookupId AS id, l.ts, v.uuid IS NOT NULL AS known, a.loaded_at
  FROM with_lookup l LEFT JOIN videos v ON v.uuid = l.lookupId LEFT JOIN cl_listed a ON a.uuid = l.lookupId
  WHERE NOT l.corrupt AND l.lookupId <> ''
)
SELECT ts::DATE AS day, id AS video_id, count(*) AS misses, min(ts) AS first_miss, max(ts) AS last_miss,
  max(CASE WHEN known THEN loaded_at END) AS listed_at
FROM cl_lookups WHERE NOT known OR loaded_at > ts GROUP BY ALL
