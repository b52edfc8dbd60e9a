SELECT DISTINCT id, event_ts, event_type, event_value
FROM outbox
WHERE id > (SELECT coalesce(max(id), -1) FROM outbox WHERE event_ts < TIMESTAMP '2025-04-01 00:00:00')
