lag_parts AS (
  SELECT topic, "partition"::BIGINT AS "partition" FROM event_log
  UNION SELECT topic, "partition"::BIGINT FROM offset_ledger
),
lag_end AS (SELECT topic, "partition"::BIGINT AS "partition", max("offset") + 1 AS log_end FROM event_log GROUP BY ALL),
lag_pending AS (
  SELECT e.topic, e."partition"::BIGINT AS "partition", count(*) AS n
  FROM event_log e JOIN offset_ledger l ON e.topic = l.topic AND e."partition" = l."partition"
  WHERE e."offset" >= l.untilOffset GROUP BY ALL
)
SELECT p.topic, p."partition", e.log_end, l.untilOffset AS saved_until,
  CASE WHEN e.log_end IS NOT NULL AND l.untilOffset IS NOT NULL THEN greatest(e.log_end - l.untilOffset, 0) END AS lag,
  CASE WHEN l.untilOffset IS NULL THEN 0 ELSE coalesce(n.n, 0) END AS pending_records
FROM lag_parts p
LEFT JOIN lag_end e ON p.topic = e.topic AND p."partition" = e."partition"
LEFT JOIN offset_ledger l ON p.topic = l.topic AND p."partition" = l."partition"
LEFT JOIN lag_pending n ON p.topic = n.topic AND p."partition" = n."partition"
