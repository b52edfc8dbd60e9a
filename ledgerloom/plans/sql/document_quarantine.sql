SELECT 'user_docs' AS source, seq AS row_id, object_id, doc AS raw FROM user_docs
WHERE doc IS NULL OR NOT coalesce(json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT', false)
UNION ALL
SELECT 'restaurant_docs', seq, object_id, doc FROM restaurant_docs
WHERE doc IS NULL OR NOT coalesce(json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT', false)
UNION ALL
SELECT 'order_docs', seq, object_id, doc FROM order_docs
WHERE doc IS NULL OR NOT coalesce(json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT', false)
UNION ALL
SELECT DISTINCT 'outbox', id, CAST(NULL AS VARCHAR), event_value FROM outbox
WHERE event_value IS NULL OR NOT coalesce(json_type(CASE WHEN json_valid(event_value) THEN event_value END) = 'OBJECT', false)
