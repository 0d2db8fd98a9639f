rc_join AS (
  SELECT coalesce(s.id, l.id) AS id, coalesce(s.date, l.date) AS date, coalesce(s.cid, l.cid) AS cid,
    coalesce(s.name, l.name) AS name, coalesce(s.nameId, l.nameId) AS nameId,
    coalesce(s.amount, 0) AS stored_amount, coalesce(s.uv, 0) AS stored_uv,
    coalesce(l.amount, 0) AS log_amount, coalesce(l.uv, 0) AS log_uv
  FROM content_store s FULL JOIN content_daily l ON s.id = l.id
)
SELECT * FROM rc_join
WHERE (stored_amount <> log_amount OR stored_uv <> log_uv)
  AND date IN (SELECT date FROM content_store) AND date IN (SELECT date FROM content_daily)
