-- The backlog: what the saved positions leave to read takes the place of the whole log.
event_log AS (
  SELECT e.* FROM main.event_log e JOIN offset_ledger l ON e.topic = l.topic AND e."partition" = l."partition"
  WHERE e."offset" >= l.untilOffset
)
