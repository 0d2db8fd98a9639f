rc_bounds AS (SELECT strftime(min(ts), '%Y%m%d') AS first_d, strftime(max(ts), '%Y%m%d') AS last_d FROM event_log),
rc_days AS (
  SELECT DISTINCT uuid, strptime(date, '%Y%m%d')::DATE AS day FROM readable, rc_bounds
  WHERE uuid <> '' AND date IS NOT NULL AND date >= first_d AND date <= last_d
),
rc_cohort AS (SELECT uuid, min(day) AS cohort FROM rc_days GROUP BY uuid),
rc_size AS (SELECT cohort, count(*) AS cohort_size FROM rc_cohort GROUP BY cohort),
rc_grid AS (
  SELECT s.cohort, s.cohort_size, o.day_offset FROM rc_size s, range(0, 30) o(day_offset), rc_bounds b
  WHERE s.cohort + o.day_offset::INTEGER <= strptime(b.last_d, '%Y%m%d')::DATE
),
rc_ret AS (
  SELECT c.cohort, (d.day - c.cohort) AS day_offset, count(*) AS retained
  FROM rc_days d JOIN rc_cohort c ON d.uuid = c.uuid GROUP BY ALL
)
SELECT strftime(g.cohort, '%Y%m%d') AS cohort_date, g.day_offset::INTEGER AS day_offset, g.cohort_size,
  coalesce(r.retained, 0) AS retained, coalesce(r.retained, 0)::DOUBLE / g.cohort_size AS rate
FROM rc_grid g LEFT JOIN rc_ret r ON g.cohort = r.cohort AND g.day_offset = r.day_offset
