SELECT 'stg_orders' AS workflow_key,
       coalesce(max(update_ts), TIMESTAMP '2025-05-31 23:59:59') AS last_ts,
       coalesce(max(object_id) FILTER (WHERE update_ts = (
         SELECT max(update_ts) FROM order_docs
         WHERE update_ts > TIMESTAMP '2025-05-31 23:59:59'
            OR (update_ts = TIMESTAMP '2025-05-31 23:59:59' AND object_id > ''))), '') AS last_key,
       count(*) AS rows
FROM order_docs
WHERE update_ts > TIMESTAMP '2025-05-31 23:59:59'
   OR (update_ts = TIMESTAMP '2025-05-31 23:59:59' AND object_id > '')
