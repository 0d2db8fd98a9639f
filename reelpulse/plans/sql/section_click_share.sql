sc_rows AS (
  SELECT date,
    CASE WHEN entry1 IS NULL OR regexp_replace(entry1, '(\|&)+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(entry1, '(\|&)+$', ''), '|&') END AS segs
  FROM readable WHERE kafkaTopic = 'click' AND pkg = 'tv.app'
),
sc_counts AS (
  SELECT date, segs[1] AS section, len(segs)::INTEGER AS depth, count(*) AS clicks FROM sc_rows GROUP BY ALL
)
SELECT date, section, depth, clicks, clicks::DOUBLE / sum(clicks) OVER (PARTITION BY date) AS share FROM sc_counts
