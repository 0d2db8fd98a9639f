ur_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY u, batch_id ORDER BY t, topic, "partition", "offset") AS rn
  FROM user_activity
),
ur_batch AS (
  SELECT u, batch_id, min(t) AS firstTime, max(t) AS lastTime FROM user_activity GROUP BY ALL
),
ur_first_batch AS (
  SELECT b.u, b.firstTime, r.pkg, r.channel, r.ip, r.bdModel, r.country, r.region, r.city, r.verCode
  FROM (SELECT u, min(batch_id) AS batch_id FROM ur_batch GROUP BY u) f
  JOIN ur_batch b ON b.u = f.u AND b.batch_id = f.batch_id
  JOIN ur_ranked r ON r.u = f.u AND r.batch_id = f.batch_id AND r.rn = 1
),
ur_last_batch AS (
  SELECT b.u, b.lastTime, coalesce(r.isVip, false) AS isVip
  FROM (SELECT u, max(batch_id) AS batch_id FROM ur_batch GROUP BY u) l
  JOIN ur_batch b ON b.u = l.u AND b.batch_id = l.batch_id
  JOIN ur_ranked r ON r.u = l.u AND r.batch_id = l.batch_id AND r.rn = 1
),
ur_new AS (
  SELECT md5(t.u) AS id, t.u, t.click, t.movieClick, t.moviePlay,
    list_filter(string_split(coalesce(t.activeDates, ''), ','), lambda x: x <> '') AS days,
    f.firstTime, coalesce(f.pkg, 'null') AS pkg, coalesce(f.channel, 'null') AS channel, coalesce(f.ip, 'null') AS ip,
    coalesce(f.bdModel, 'null') AS bdModel, coalesce(f.country, 'null') AS country,
    coalesce(f.region, 'null') AS province, coalesce(f.city, 'null') AS city, f.verCode,
    l.lastTime, l.isVip
  FROM user_totals t JOIN ur_first_batch f ON t.u = f.u JOIN ur_last_batch l ON t.u = l.u
)
SELECT coalesce(s.id, n.id) AS id,
  CASE WHEN s.id IS NOT NULL THEN s.pkg ELSE n.pkg END AS pkg,
  CASE WHEN s.id IS NOT NULL THEN s.uuid ELSE n.u END AS uuid,
  CASE WHEN s.id IS NOT NULL THEN s.channel ELSE n.channel END AS channel,
  CASE WHEN s.id IS NOT NULL THEN s.ip ELSE n.ip END AS ip,
  CASE WHEN s.id IS NOT NULL THEN s.bdModel ELSE n.bdModel END AS bdModel,
  CASE WHEN s.id IS NOT NULL THEN s.country ELSE n.country END AS country,
  CASE WHEN s.id IS NOT NULL THEN s.province ELSE n.province END AS province,
  CASE WHEN s.id IS NOT NULL THEN s.city ELSE n.city END AS city,
  CASE WHEN s.id IS NOT NULL THEN s.verCode ELSE n.verCode END AS verCode,
  CASE WHEN n.id IS NOT NULL THEN n.isVip ELSE s.isVip END AS isVip,
  CASE WHEN s.id IS NOT NULL THEN s.firstTime ELSE n.firstTime END AS firstTime,
  CASE WHEN n.id IS NOT NULL THEN n.lastTime ELSE s.lastTime END AS lastTime,
  CASE WHEN n.id IS NOT NULL THEN nullif(array_to_string(list_sort(list_distinct(list_filter(
      string_split(coalesce(s.activeDates, ''), ',') || n.days, lambda x: x <> ''))), ','), '')
    ELSE s.activeDates END AS activeDates,
  coalesce(s.click, 0) + coalesce(n.click, 0) AS click,
  coalesce(s.movieClick, 0) + coalesce(n.movieClick, 0) AS movieClick,
  coalesce(s.moviePlay, 0) + coalesce(n.moviePlay, 0) AS moviePlay
FROM user_store s FULL JOIN ur_new n ON s.id = n.id
