SELECT id, event_ts, event_value
FROM (SELECT DISTINCT id, event_ts, event_value FROM outbox WHERE event_type = 'bonus_transaction' AND id > -1)
ORDER BY id
LIMIT 1000
