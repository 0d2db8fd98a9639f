-- Components of the videos that at least two devices both played, found by following all links.
cv_plays AS MATERIALIZED (
  SELECT DISTINCT uuid, nameId FROM readable WHERE kafkaTopic = 'movie_play' AND uuid <> '' AND nameId <> ''
),
cv_links AS MATERIALIZED (
  SELECT a.nameId AS a, b.nameId AS b FROM cv_plays a JOIN cv_plays b ON a.uuid = b.uuid AND a.nameId <> b.nameId
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT nameId, min(other) AS component, count(*) AS size FROM (
  WITH RECURSIVE reached AS (
    SELECT DISTINCT nameId, nameId AS other FROM cv_plays
    UNION
    SELECT r.nameId, l.b FROM reached r JOIN cv_links l ON l.a = r.other
  )
  SELECT * FROM reached
) GROUP BY nameId
