vl_table AS (@content_click_job),
vl_daily AS (SELECT nameId, date, sum(amount)::BIGINT AS views FROM vl_table GROUP BY ALL),
vl_peak AS (SELECT *, row_number() OVER (PARTITION BY nameId ORDER BY views DESC, date) AS rn FROM vl_daily)
SELECT t.nameId, any_value(v.title) AS title, sum(t.amount)::BIGINT AS views, count(DISTINCT t.date) AS days,
  min(t.date) AS first_date, max(t.date) AS last_date, any_value(p.date) AS peak_date, any_value(p.views) AS peak_views,
  count(DISTINCT t.name) AS names
FROM vl_table t JOIN vl_peak p ON p.nameId = t.nameId AND p.rn = 1 LEFT JOIN videos v ON v.uuid = t.nameId
GROUP BY t.nameId
