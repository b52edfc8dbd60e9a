SELECT DISTINCT id, event_ts, event_type, event_value FROM outbox
