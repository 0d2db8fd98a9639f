SELECT e.topic, e."partition", e."offset", e."key", e.value, e.ts, e.batch_id
FROM event_log e JOIN offset_ledger l ON e.topic = l.topic AND e."partition" = l."partition"
WHERE e."offset" >= l.untilOffset
