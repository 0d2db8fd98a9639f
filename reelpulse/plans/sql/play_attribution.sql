-- Every play with the latest earlier click of its session, found by comparing all pairs.
pa_rows AS (
  SELECT DISTINCT topic, "partition", "offset", date, kafkaTopic, uuid, session, rectime,
    CASE WHEN entry1 IS NOT NULL AND regexp_replace(entry1, '(\|&)+$', '') <> ''
         THEN string_split(regexp_replace(entry1, '(\|&)+$', ''), '|&')[1] END AS section
  FROM readable WHERE pkg = 'tv.app' AND kafkaTopic IN ('click', 'movie_play')
),
pa_plays AS (
  SELECT p.topic, p."partition", p."offset", p.date, nullif(p.uuid, '') AS uuid,
    arg_max(c.section, (c.rectime, c.topic, c."partition", c."offset")) AS section
  FROM (SELECT * FROM pa_rows WHERE kafkaTopic = 'movie_play') p
  LEFT JOIN (SELECT * FROM pa_rows WHERE kafkaTopic = 'click' AND section IS NOT NULL AND uuid <> '' AND session <> '') c
    ON c.uuid = p.uuid AND c.session = p.session AND c.rectime <= p.rectime
  GROUP BY ALL
)
SELECT date, section, count(*) AS plays, count(DISTINCT uuid) AS devices,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY date) AS share
FROM pa_plays GROUP BY date, section
