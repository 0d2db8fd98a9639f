SELECT coalesce(s.id, h.id) AS id, coalesce(s.date, h.date) AS date, coalesce(s.cid, h.cid) AS cid,
  coalesce(s.uv, 0) + coalesce(h.uv, 0) AS uv, coalesce(s.amount, 0) + coalesce(h.amount, 0) AS amount
FROM home_store s FULL JOIN home_daily h ON s.id = h.id
