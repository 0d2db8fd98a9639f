SELECT coalesce(s.id, c.id) AS id, coalesce(s.date, c.date) AS date, coalesce(s.cid, c.cid) AS cid,
  coalesce(s.name, c.name) AS name, coalesce(s.nameId, c.nameId) AS nameId,
  coalesce(s.uv, 0) + coalesce(c.uv, 0) AS uv, coalesce(s.amount, 0) + coalesce(c.amount, 0) AS amount
FROM content_store s FULL JOIN content_daily c ON s.id = c.id
