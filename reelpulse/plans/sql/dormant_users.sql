SELECT id, uuid, isVip, greatest(firstTime, lastTime) AS last_seen,
  floor(((SELECT max(epoch_us(ts) // 1000) FROM event_log) - greatest(firstTime, lastTime)) / 86400000)::BIGINT AS days_away
FROM user_store s
WHERE NOT EXISTS (SELECT 1 FROM decoded d WHERE NOT d.corrupt AND coalesce(d.uuid, 'null') = s.uuid)
