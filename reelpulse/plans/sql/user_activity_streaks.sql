st_text AS (
  SELECT uuid, unnest(string_split(coalesce(activeDates, ''), ',')) AS d FROM user_store
  UNION ALL
  SELECT coalesce(uuid, 'null'), date FROM readable
  WHERE kafkaTopic IN ('user', 'user_dayly', 'click', 'movie_click', 'movie_play')
),
st_days AS (
  SELECT DISTINCT uuid, try_strptime(d, '%Y%m%d')::DATE AS day FROM st_text
  WHERE regexp_full_match(d, '[0-9]{8}') AND try_strptime(d, '%Y%m%d') IS NOT NULL
),
st_runs AS (
  SELECT uuid, day, (day - DATE '1970-01-01') - row_number() OVER (PARTITION BY uuid ORDER BY day) AS run FROM st_days
),
st_len AS (SELECT uuid, run, count(*) AS len, max(day) AS end_day FROM st_runs GROUP BY ALL)
SELECT uuid, sum(len)::BIGINT AS active_days, max(len) AS longest_streak,
  strftime(arg_max(end_day, (len, end_day)), '%Y%m%d') AS streak_end
FROM st_len GROUP BY uuid
