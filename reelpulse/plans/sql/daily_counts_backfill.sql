bf_bounds AS (SELECT strftime(min(ts), '%Y%m%d') AS first_d, strftime(max(ts), '%Y%m%d') AS last_d FROM event_log)
SELECT id, date, cid, name, nameId, uv, amount FROM content_store, bf_bounds WHERE NOT (date >= first_d AND date <= last_d)
UNION ALL
SELECT id, date, cid, name, nameId, uv, amount FROM content_daily, bf_bounds WHERE date >= first_d AND date <= last_d
