WITH valid AS (
  SELECT seq, object_id, doc FROM order_docs WHERE json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'
), ids AS (
  SELECT seq, object_id,
         CASE json_type(doc, '$.restaurant.id')
              WHEN 'OBJECT' THEN json_extract_string(doc, '$.restaurant.id."$oid"')
              WHEN 'ARRAY' THEN NULL
              ELSE json_extract_string(doc, '$.restaurant.id') END AS restaurant_key,
         CASE json_type(doc, '$.user.id')
              WHEN 'OBJECT' THEN json_extract_string(doc, '$.user.id."$oid"')
              WHEN 'ARRAY' THEN NULL
              ELSE json_extract_string(doc, '$.user.id') END AS user_key
  FROM valid
)
SELECT seq, object_id, restaurant_key, user_key,
       CASE WHEN restaurant_key IS NULL THEN 'restaurant.id' WHEN user_key IS NULL THEN 'user.id' END AS missing
FROM ids
