ldc_rows AS (
  SELECT r.*, strftime(ts, '%Y%m%d') AS arrival_date,
    EXISTS (SELECT 1 FROM home_kept h WHERE h.topic = r.topic AND h."partition" = r."partition"
            AND h."offset" = r."offset") AS is_home,
    (pkg = 'tv.app' AND nameId <> '') AS is_content
  FROM readable r WHERE rectime IS NOT NULL AND date IS NOT NULL
)
SELECT date, arrival_date, count(*) AS events, count(*) FILTER (WHERE is_home) AS home_rows,
  count(*) FILTER (WHERE coalesce(is_content, false)) AS content_rows,
  count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices
FROM ldc_rows WHERE arrival_date > date GROUP BY ALL
