hh_rows AS (SELECT nameId FROM readable WHERE kafkaTopic = 'movie_play' AND nameId <> '')
SELECT nameId, count(*) AS plays_estimate FROM hh_rows GROUP BY nameId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM hh_rows)
