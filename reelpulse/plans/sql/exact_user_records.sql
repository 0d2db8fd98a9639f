eu AS (SELECT * FROM user_batch)
SELECT coalesce(s.id, b.id) AS id,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN
         CASE WHEN s.firstTime <= b.firstTime THEN s.pkg ELSE b.pkg END
       WHEN s.id IS NOT NULL THEN s.pkg ELSE b.pkg END AS pkg,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN
         CASE WHEN s.firstTime <= b.firstTime THEN s.uuid ELSE b.uuid END
       WHEN s.id IS NOT NULL THEN s.uuid ELSE b.uuid END AS uuid,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN
         CASE WHEN s.firstTime <= b.firstTime THEN s.channel ELSE b.channel END
       WHEN s.id IS NOT NULL THEN s.channel ELSE b.channel END AS channel,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN
         CASE WHEN s.firstTime <= b.firstTime THEN s.ip ELSE b.ip END
       WHEN s.id IS NOT NULL THEN s.ip ELSE b.ip END AS ip,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN
         CASE WHEN s.firstTime <= b.firstTime THEN s.bdModel ELSE b.bdModel END
       WHEN s.id IS NOT NULL THEN s.bdModel ELSE b.bdModel END AS bdModel,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN
         CASE WHEN s.firstTime <= b.firstTime THEN s.country ELSE b.country END
       WHEN s.id IS NOT NULL THEN s.country ELSE b.country END AS country,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN
         CASE WHEN s.firstTime <= b.firstTime THEN s.province ELSE b.province END
       WHEN s.id IS NOT NULL THEN s.province ELSE b.province END AS province,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN
         CASE WHEN s.firstTime <= b.firstTime THEN s.city ELSE b.city END
       WHEN s.id IS NOT NULL THEN s.city ELSE b.city END AS city,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN
         CASE WHEN s.firstTime <= b.firstTime THEN s.verCode ELSE b.verCode END
       WHEN s.id IS NOT NULL THEN s.verCode ELSE b.verCode END AS verCode,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN b.latestVip
       WHEN s.id IS NOT NULL THEN s.isVip ELSE b.isVip END AS isVip,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN least(s.firstTime, s.lastTime, b.firstTime, b.lastTime)
       WHEN s.id IS NOT NULL THEN s.firstTime ELSE b.firstTime END AS firstTime,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN greatest(s.firstTime, s.lastTime, b.firstTime, b.lastTime)
       WHEN s.id IS NOT NULL THEN s.lastTime ELSE b.lastTime END AS lastTime,
  CASE WHEN s.id IS NOT NULL AND b.id IS NOT NULL THEN nullif(array_to_string(list_sort(list_distinct(list_filter(
         string_split(coalesce(s.activeDates, ''), ',') || string_split(coalesce(b.activeDates, ''), ','),
         lambda x: x <> ''))), ','), '')
       WHEN s.id IS NOT NULL THEN s.activeDates ELSE b.activeDates END AS activeDates,
  coalesce(s.click, 0) + coalesce(b.click, 0) AS click,
  coalesce(s.movieClick, 0) + coalesce(b.movieClick, 0) AS movieClick,
  coalesce(s.moviePlay, 0) + coalesce(b.moviePlay, 0) AS moviePlay
FROM user_store s FULL JOIN eu b ON s.id = b.id
