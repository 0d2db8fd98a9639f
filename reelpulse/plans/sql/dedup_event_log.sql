SELECT DISTINCT topic, "partition", "offset", "key", value, ts, batch_id FROM event_log
