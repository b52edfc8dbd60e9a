SELECT object_id, min(update_ts) AS first_update_ts
FROM order_docs
WHERE update_ts >= TIMESTAMP '2025-06-01 00:00:00'
  AND object_id NOT IN (SELECT object_id FROM order_docs WHERE update_ts < TIMESTAMP '2025-06-01 00:00:00')
GROUP BY object_id
