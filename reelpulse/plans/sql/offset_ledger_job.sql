lb AS (SELECT topic, "partition", batch_id, min("offset") AS fo, max("offset") + 1 AS uo FROM event_log GROUP BY ALL),
ll AS (SELECT topic, "partition"::BIGINT AS "partition", arg_max(fo, batch_id) AS fo, arg_max(uo, batch_id) AS uo
       FROM lb GROUP BY ALL),
lr AS (SELECT md5(topic || ',' || "partition"::VARCHAR) AS id, topic, "partition", fo, uo FROM ll)
SELECT coalesce(r.id, l.id) AS id, coalesce(r.topic, l.topic) AS topic, coalesce(r."partition", l."partition") AS "partition",
  CASE WHEN r.id IS NOT NULL THEN r.fo ELSE l.fromOffset END AS fromOffset,
  CASE WHEN r.id IS NOT NULL THEN r.uo ELSE l.untilOffset END AS untilOffset
FROM offset_ledger l FULL JOIN lr r ON l.id = r.id
