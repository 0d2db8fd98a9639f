hb AS (
  SELECT md5(date || '[@!@]' || cid) AS id, date, cid, batch_id,
    count(DISTINCT uuid) + max(CASE WHEN uuid IS NULL THEN 1 ELSE 0 END) AS uv, count(*) AS amount
  FROM home_kept GROUP BY ALL
),
hs AS (SELECT id, date, cid, sum(uv)::BIGINT AS uv, sum(amount)::BIGINT AS amount FROM hb GROUP BY ALL)
SELECT coalesce(s.id, h.id) AS id, coalesce(s.date, h.date) AS date, coalesce(s.cid, h.cid) AS cid,
  coalesce(s.uv, 0) + coalesce(h.uv, 0) AS uv, coalesce(s.amount, 0) + coalesce(h.amount, 0) AS amount
FROM home_store s FULL JOIN hs h ON s.id = h.id
