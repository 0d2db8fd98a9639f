pc_rows AS (
  SELECT DISTINCT topic, "partition", "offset", uuid, rectime, ip, verCode, isVip
  FROM decoded WHERE NOT corrupt AND uuid <> '' AND rectime IS NOT NULL
),
pc_prev AS (
  SELECT *,
    last_value(ip IGNORE NULLS) OVER w AS prev_ip,
    last_value(verCode IGNORE NULLS) OVER w AS prev_ver,
    last_value(isVip IGNORE NULLS) OVER w AS prev_vip
  FROM pc_rows
  WINDOW w AS (PARTITION BY uuid ORDER BY rectime, topic, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
pc_counts AS (
  SELECT uuid,
    count(*) FILTER (WHERE ip IS NOT NULL AND prev_ip IS NOT NULL AND ip <> prev_ip) AS ip_changes,
    count(*) FILTER (WHERE verCode IS NOT NULL AND prev_ver IS NOT NULL AND verCode <> prev_ver) AS version_changes,
    count(*) FILTER (WHERE isVip IS NOT NULL AND prev_vip IS NOT NULL AND isVip <> prev_vip) AS vip_changes,
    count(*) FILTER (WHERE isVip AND prev_vip = false) AS vip_gained
  FROM pc_prev GROUP BY uuid
)
SELECT * FROM pc_counts WHERE ip_changes > 0 OR version_changes > 0 OR vip_changes > 0
