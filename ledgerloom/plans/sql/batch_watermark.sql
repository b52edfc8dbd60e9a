SELECT 'user_docs' AS source, count(*) AS rows, max(update_ts) AS cursor_ts,
       max(object_id) FILTER (WHERE update_ts = (SELECT max(update_ts) FROM user_docs)) AS cursor_key,
       CAST(NULL AS BIGINT) AS cursor_id
FROM user_docs
UNION ALL
SELECT 'restaurant_docs', count(*), max(update_ts),
       max(object_id) FILTER (WHERE update_ts = (SELECT max(update_ts) FROM restaurant_docs)), NULL
FROM restaurant_docs
UNION ALL
SELECT 'order_docs', count(*), max(update_ts),
       max(object_id) FILTER (WHERE update_ts = (SELECT max(update_ts) FROM order_docs)), NULL
FROM order_docs
UNION ALL
SELECT 'outbox', count(*), NULL, NULL, max(id) FROM outbox
UNION ALL
SELECT 'bonus_users', count(*), NULL, NULL, max(id) FROM bonus_users
