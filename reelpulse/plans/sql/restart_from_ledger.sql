rl_home AS (@home_click_job),
rl_content AS (@content_click_job),
rl_user AS (@user_record_job),
rl_ends AS (SELECT topic, "partition", max("offset") + 1 AS until FROM main.event_log GROUP BY ALL)
SELECT 'home' AS table_name, id, uv, amount, NULL AS click, NULL AS movieClick, NULL AS moviePlay, NULL AS lastTime,
  NULL AS activeDates, NULL AS untilOffset FROM rl_home
UNION ALL SELECT 'content', id, uv, amount, NULL, NULL, NULL, NULL, NULL, NULL FROM rl_content
UNION ALL SELECT 'user', id, NULL, NULL, click, movieClick, moviePlay, lastTime, activeDates, NULL FROM rl_user
UNION ALL SELECT 'offsets', coalesce(l.id, md5(e.topic || ',' || e."partition"::VARCHAR)), NULL, NULL, NULL, NULL, NULL,
  NULL, NULL, greatest(l.untilOffset, e.until) FROM offset_ledger l FULL JOIN rl_ends e
  ON l.topic = e.topic AND l."partition" = e."partition"
