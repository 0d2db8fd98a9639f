cb AS (
  SELECT md5(date || '[@!@]' || cid || '[@!@]' || name || '[@!@]' || nameId) AS id, date, cid, name, nameId, batch_id,
    count(DISTINCT uuid) + max(CASE WHEN uuid IS NULL THEN 1 ELSE 0 END) AS uv, count(*) AS amount
  FROM content_kept GROUP BY ALL
),
cs AS (SELECT id, date, cid, name, nameId, sum(uv)::BIGINT AS uv, sum(amount)::BIGINT AS amount FROM cb GROUP BY ALL)
SELECT coalesce(s.id, c.id) AS id, coalesce(s.date, c.date) AS date, coalesce(s.cid, c.cid) AS cid,
  coalesce(s.name, c.name) AS name, coalesce(s.nameId, c.nameId) AS nameId,
  coalesce(s.uv, 0) + coalesce(c.uv, 0) AS uv, coalesce(s.amount, 0) + coalesce(c.amount, 0) AS amount
FROM content_store s FULL JOIN cs c ON s.id = c.id
