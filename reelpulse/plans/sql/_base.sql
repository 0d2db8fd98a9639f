-- Shared definitions for the reference SQL of the reports (DuckDB dialect).
-- Views event_log, video_feed and topic_feed hold the stored tables.
-- decoded: every record with typed payload fields and the corrupt flag.
-- videos, topics: one current catalogue row per key, the last line winning.
-- enriched: decoded events with lookup id, catalogue overlays and event day,
-- dated with the fixed archive clock 1700000000000 when rectime is missing.
log_obj AS (
  SELECT topic, "partition", "offset", "key", value, ts, batch_id,
    CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS obj
  FROM event_log
),
log_text AS (
  SELECT *,
    json_extract_string(obj, '$.kafkaTopic') AS kafkaTopic_t,
    json_extract_string(obj, '$.pkg') AS pkg_t,
    json_extract_string(obj, '$.uuid') AS uuid_t,
    json_extract_string(obj, '$.rectime') AS rectime_t,
    json_extract_string(obj, '$.entry1') AS entry1_t,
    json_extract_string(obj, '$.entry1Id') AS entry1Id_t,
    json_extract_string(obj, '$.nameId') AS nameId_t,
    json_extract_string(obj, '$.name') AS name_t,
    json_extract_string(obj, '$.cid') AS cid_t,
    json_extract_string(obj, '$.topicId') AS topicId_t,
    json_extract_string(obj, '$.channel') AS channel_t,
    json_extract_string(obj, '$.ip') AS ip_t,
    json_extract_string(obj, '$.bdModel') AS bdModel_t,
    json_extract_string(obj, '$.country') AS country_t,
    json_extract_string(obj, '$.region') AS region_t,
    json_extract_string(obj, '$.city') AS city_t,
    json_extract_string(obj, '$.verCode') AS verCode_t,
    json_extract_string(obj, '$.isVip') AS isVip_t,
    json_extract_string(obj, '$.dpi') AS dpi_t,
    json_extract_string(obj, '$.duration') AS duration_t,
    json_extract_string(obj, '$.playPerc') AS playPerc_t,
    json_extract_string(obj, '$.page') AS page_t,
    json_extract_string(obj, '$.prevPage') AS prevPage_t,
    json_extract_string(obj, '$.session') AS session_t
  FROM log_obj
),
log_flagged AS (
  SELECT *,
    obj IS NULL OR (rectime_t IS NOT NULL AND NOT coalesce(
      regexp_full_match(rectime_t, '-?[0-9]+') AND try_cast(rectime_t AS BIGINT) IS NOT NULL, false)) AS corrupt
  FROM log_text
),
decoded AS (
  SELECT topic, "partition", "offset", batch_id, ts, value,
    CASE WHEN NOT corrupt THEN kafkaTopic_t END AS kafkaTopic,
    CASE WHEN NOT corrupt THEN pkg_t END AS pkg,
    CASE WHEN NOT corrupt THEN uuid_t END AS uuid,
    CASE WHEN NOT corrupt THEN CASE WHEN regexp_full_match(rectime_t, '-?[0-9]+') THEN try_cast(rectime_t AS BIGINT) END END AS rectime,
    CASE WHEN NOT corrupt THEN entry1_t END AS entry1,
    CASE WHEN NOT corrupt THEN entry1Id_t END AS entry1Id,
    CASE WHEN NOT corrupt THEN nameId_t END AS nameId,
    CASE WHEN NOT corrupt THEN name_t END AS name,
    CASE WHEN NOT corrupt THEN cid_t END AS cid,
    CASE WHEN NOT corrupt THEN topicId_t END AS topicId,
    CASE WHEN NOT corrupt THEN channel_t END AS channel,
    CASE WHEN NOT corrupt THEN ip_t END AS ip,
    CASE WHEN NOT corrupt THEN bdModel_t END AS bdModel,
    CASE WHEN NOT corrupt THEN country_t END AS country,
    CASE WHEN NOT corrupt THEN region_t END AS region,
    CASE WHEN NOT corrupt THEN city_t END AS city,
    CASE WHEN NOT corrupt THEN verCode_t END AS verCode,
    CASE WHEN NOT corrupt THEN CASE WHEN isVip_t IN ('true', '1') THEN true WHEN isVip_t IN ('false', '0') THEN false END END AS isVip,
    CASE WHEN NOT corrupt THEN CASE WHEN regexp_full_match(dpi_t, '-?[0-9]+') THEN try_cast(dpi_t AS BIGINT) END END AS dpi,
    CASE WHEN NOT corrupt THEN CASE WHEN regexp_full_match(duration_t, '-?[0-9]+') THEN try_cast(duration_t AS BIGINT) END END AS duration,
    CASE WHEN NOT corrupt THEN CASE WHEN regexp_full_match(playPerc_t, '-?[0-9]+') THEN try_cast(playPerc_t AS BIGINT) END END AS playPerc,
    CASE WHEN NOT corrupt THEN page_t END AS page,
    CASE WHEN NOT corrupt THEN prevPage_t END AS prevPage,
    CASE WHEN NOT corrupt THEN session_t END AS session,
    corrupt
  FROM log_flagged
),
videos_lines AS (
  SELECT line_no, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS obj
  FROM video_feed
),
videos_parsed AS (
  SELECT line_no,
    json_extract_string(obj, '$.uuid') AS uuid,
    json_extract_string(obj, '$.cid') AS cid,
    CASE WHEN regexp_full_match(json_extract_string(obj, '$.specialType'), '-?[0-9]+') THEN try_cast(json_extract_string(obj, '$.specialType') AS BIGINT) END AS specialType,
    json_extract_string(obj, '$.title') AS title,
    json_extract_string(obj, '$.actor') AS actor,
    json_extract_string(obj, '$.area') AS area,
    json_extract_string(obj, '$.cat') AS cat,
    json_extract_string(obj, '$.director') AS director,
    CASE WHEN regexp_full_match(json_extract_string(obj, '$.year'), '-?[0-9]+') THEN try_cast(json_extract_string(obj, '$.year') AS BIGINT) END AS year,
    json_extract_string(obj, '$.mark') AS mark
  FROM videos_lines WHERE obj IS NOT NULL
),
videos AS (
  SELECT uuid, cid, specialType, title, actor, area, cat, director, year, mark FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY line_no DESC) AS rn
    FROM videos_parsed WHERE uuid IS NOT NULL AND uuid <> ''
  ) WHERE rn = 1
),
topics_lines AS (
  SELECT line_no, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS obj
  FROM topic_feed
),
topics_parsed AS (
  SELECT line_no,
    json_extract_string(obj, '$.topicId') AS topicId,
    json_extract_string(obj, '$.cid') AS cid,
    CASE WHEN regexp_full_match(json_extract_string(obj, '$.specialType'), '-?[0-9]+') THEN try_cast(json_extract_string(obj, '$.specialType') AS BIGINT) END AS specialType,
    json_extract_string(obj, '$.title') AS title,
    json_extract_string(obj, '$.template') AS template
  FROM topics_lines WHERE obj IS NOT NULL
),
topics AS (
  SELECT topicId, cid, specialType, title, template FROM (
    SELECT *, row_number() OVER (PARTITION BY topicId ORDER BY line_no DESC) AS rn
    FROM topics_parsed WHERE topicId IS NOT NULL AND topicId <> ''
  ) WHERE rn = 1
),
with_lookup AS (
  SELECT *, CASE WHEN lk <> '' THEN lk END AS lookupId FROM (
    SELECT *,
      CASE WHEN kafkaTopic = 'click' AND entry1Id <> '' THEN
        CASE WHEN regexp_replace(entry1Id, '(\|&)+$', '') = '' THEN NULL
             ELSE string_split(regexp_replace(entry1Id, '(\|&)+$', ''), '|&')[-1] END
      ELSE nameId END AS lk
    FROM decoded
  )
),
enriched AS (
  SELECT e.topic, e."partition", e."offset", e.batch_id, e.ts, e.value, e.kafkaTopic, e.pkg, e.uuid, e.rectime,
    CASE WHEN NOT e.corrupt THEN strftime(epoch_ms(coalesce(e.rectime, 1700000000000)), '%Y%m%d') END AS date,
    e.entry1, e.entry1Id,
    CASE WHEN v.uuid IS NOT NULL THEN e.lookupId ELSE e.nameId END AS nameId,
    CASE WHEN v.uuid IS NOT NULL THEN v.title ELSE e.name END AS name,
    CASE WHEN v.uuid IS NOT NULL THEN v.cid ELSE e.cid END AS cid,
    CASE WHEN t.topicId IS NOT NULL THEN t.specialType WHEN v.uuid IS NOT NULL THEN v.specialType END AS specId,
    v.actor, v.area, v.cat, v.director, v."year", v.mark,
    e.topicId, t.cid AS topicCid, t.title AS topicTitle, t.template AS topicType,
    e.channel, e.ip, e.bdModel, e.country, e.region, e.city, e.verCode, e.isVip, e.dpi, e.duration,
    e.playPerc, e.page, e.prevPage, e.session, e.corrupt, e.lookupId,
    v.uuid IS NOT NULL AS videoHit, t.topicId IS NOT NULL AS topicHit
  FROM with_lookup e
  LEFT JOIN videos v ON e.lookupId = v.uuid
  LEFT JOIN topics t ON e.topicId = t.topicId
),
readable AS (
  SELECT * FROM enriched WHERE NOT corrupt
),
home_kept AS (
  SELECT * FROM readable
  WHERE kafkaTopic = 'click' AND pkg = 'tv.app'
    AND cid IN ('1', '2', '3', '4', '5', '8', '514', '525', '526', '529')
    AND entry1 IS NOT NULL AND regexp_replace(entry1, '(\|&)+$', '') <> ''
    AND len(string_split(regexp_replace(entry1, '(\|&)+$', ''), '|&')) = 2
    AND string_split(regexp_replace(entry1, '(\|&)+$', ''), '|&')[1] = '精选'
),
home_daily AS (
  SELECT md5(date || '[@!@]' || cid) AS id, date, cid,
    (count(DISTINCT uuid) + max(CASE WHEN uuid IS NULL THEN 1 ELSE 0 END))::BIGINT AS uv,
    count(*)::BIGINT AS amount
  FROM home_kept GROUP BY date, cid
),
content_kept AS (
  SELECT batch_id, date, uuid, nameId, coalesce(cid, 'null') AS cid, coalesce(name, 'null') AS name
  FROM readable WHERE pkg = 'tv.app' AND nameId <> ''
),
content_daily AS (
  SELECT md5(date || '[@!@]' || cid || '[@!@]' || name || '[@!@]' || nameId) AS id, date, cid, name, nameId,
    (count(DISTINCT uuid) + max(CASE WHEN uuid IS NULL THEN 1 ELSE 0 END))::BIGINT AS uv,
    count(*)::BIGINT AS amount
  FROM content_kept GROUP BY date, cid, name, nameId
),
user_activity AS (
  SELECT *, coalesce(uuid, 'null') AS u, coalesce(rectime, 1700000000000) AS t
  FROM readable WHERE kafkaTopic IN ('user', 'user_dayly', 'click', 'movie_click', 'movie_play')
),
user_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY u ORDER BY t, topic, "partition", "offset") AS rn
    FROM user_activity
  ) WHERE rn = 1
),
user_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY u ORDER BY t DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
    FROM user_activity
  ) WHERE rn = 1
),
user_totals AS (
  SELECT u, min(t) AS firstTime, max(t) AS lastTime,
    count(*) FILTER (WHERE kafkaTopic = 'click')::BIGINT AS click,
    count(*) FILTER (WHERE kafkaTopic = 'movie_click')::BIGINT AS movieClick,
    count(*) FILTER (WHERE kafkaTopic = 'movie_play')::BIGINT AS moviePlay,
    string_agg(DISTINCT date, ',' ORDER BY date) FILTER (WHERE date <> '') AS activeDates
  FROM user_activity GROUP BY u
),
user_batch AS (
  SELECT md5(a.u) AS id, coalesce(f.pkg, 'null') AS pkg, a.u AS uuid,
    coalesce(f.channel, 'null') AS channel, coalesce(f.ip, 'null') AS ip,
    coalesce(f.bdModel, 'null') AS bdModel, coalesce(f.country, 'null') AS country,
    coalesce(f.region, 'null') AS province, coalesce(f.city, 'null') AS city, f.verCode,
    coalesce(f.isVip, false) AS isVip, a.firstTime, a.lastTime, a.activeDates,
    a.click, a.movieClick, a.moviePlay, coalesce(l.isVip, false) AS latestVip
  FROM user_totals a JOIN user_first f ON a.u = f.u JOIN user_latest l ON a.u = l.u
)
