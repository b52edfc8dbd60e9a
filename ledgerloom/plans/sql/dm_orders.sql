WITH rdocs AS (
  SELECT seq, object_id, update_ts, CASE WHEN json_valid(doc) THEN doc END AS doc FROM restaurant_docs
), rvalid AS (
  SELECT seq, object_id, update_ts, doc,
         CASE WHEN json_type(doc, '$.name') IS NULL THEN '' ELSE json_extract_string(doc, '$.name') END AS name
  FROM rdocs WHERE json_type(doc) = 'OBJECT'
), rlate AS (
  SELECT *, max(update_ts) OVER (PARTITION BY object_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM rvalid WHERE name IS NOT NULL
), rapplied AS (
  SELECT *, lag(name) OVER (PARTITION BY object_id ORDER BY seq) AS prev_name
  FROM rlate WHERE prev_max IS NULL OR update_ts >= prev_max
), rversions AS (
  SELECT seq AS version_id, object_id AS restaurant_key, name, update_ts AS active_from,
         coalesce(lead(update_ts) OVER (PARTITION BY object_id ORDER BY seq), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM rapplied WHERE prev_name IS NULL OR prev_name <> name
), current_names AS (
  SELECT restaurant_key, name FROM rversions WHERE active_to = TIMESTAMP '2099-12-31 00:00:00'
), items AS (
  SELECT r.object_id, r.update_ts, json_extract(r.doc, '$.menu[' || pos || ']') AS item
  FROM rvalid r, LATERAL (SELECT unnest(range(CAST(json_array_length(r.doc, '$.menu') AS BIGINT))) AS pos)
  WHERE json_type(r.doc, '$.menu') = 'ARRAY'
), item_fields AS (
  SELECT object_id, update_ts,
         CASE WHEN json_type(item, '$._id') IS NULL THEN ''
              ELSE coalesce(CASE json_type(item, '$._id')
                                 WHEN 'OBJECT' THEN json_extract_string(item, '$._id."$oid"')
                                 WHEN 'ARRAY' THEN NULL
                                 ELSE json_extract_string(item, '$._id') END, '') END AS product_id,
         CASE WHEN json_type(item, '$.price') IS NULL THEN CAST(0 AS DECIMAL(19,5))
              ELSE try_cast(json_extract_string(item, '$.price') AS DECIMAL(19,5)) END AS price
  FROM items
), products AS (
  SELECT DISTINCT i.product_id
  FROM item_fields i JOIN rversions v
    ON v.restaurant_key = i.object_id AND v.active_from <= i.update_ts AND i.update_ts < v.active_to
  WHERE i.price IS NOT NULL
), udocs AS (
  SELECT object_id, CASE WHEN json_valid(doc) THEN doc END AS doc FROM user_docs
), users AS (
  SELECT DISTINCT object_id FROM udocs
  WHERE json_type(doc) = 'OBJECT'
    AND coalesce(json_type(doc, '$.login'), '') <> 'NULL' AND coalesce(json_type(doc, '$.name'), '') <> 'NULL'
), odocs AS (
  SELECT seq, object_id, CASE WHEN json_valid(doc) THEN doc END AS doc FROM order_docs
), order_fields AS (
  SELECT seq, object_id,
         CASE WHEN json_type(doc, '$.final_status') = 'NULL' THEN NULL ELSE json_extract_string(doc, '$.final_status') END AS final_status,
         CASE WHEN json_type(doc, '$.date') = 'OBJECT' THEN json_extract_string(doc, '$.date."$date"')
              ELSE json_extract_string(doc, '$.date') END AS date_text,
         CASE json_type(doc, '$.restaurant.id') WHEN 'OBJECT' THEN json_extract_string(doc, '$.restaurant.id."$oid"')
              WHEN 'ARRAY' THEN NULL ELSE json_extract_string(doc, '$.restaurant.id') END AS restaurant_key,
         CASE json_type(doc, '$.user.id') WHEN 'OBJECT' THEN json_extract_string(doc, '$.user.id."$oid"')
              WHEN 'ARRAY' THEN NULL ELSE json_extract_string(doc, '$.user.id') END AS user_key
  FROM odocs WHERE json_type(doc) = 'OBJECT'
), final_rows AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_text, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(regexp_extract(date_text, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 1) || ' ' ||
                            regexp_extract(date_text, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 2) AS TIMESTAMP)
         END AS ts
  FROM order_fields
  WHERE final_status IN ('CLOSED', 'CANCELLED') AND date_text <> ''
), first_final AS (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY seq) AS rn FROM final_rows WHERE ts IS NOT NULL
), user_fields AS (
  SELECT seq, object_id,
         CASE WHEN json_type(doc, '$.login') IS NULL THEN '' ELSE json_extract_string(doc, '$.login') END AS login,
         CASE WHEN json_type(doc, '$.name') IS NULL THEN '' ELSE json_extract_string(doc, '$.name') END AS name
  FROM (SELECT seq, object_id, CASE WHEN json_valid(doc) THEN doc END AS doc FROM user_docs)
  WHERE json_type(doc) = 'OBJECT'
), dm_users AS (
  SELECT object_id AS user_id, min(seq) AS user_sk, arg_min(login, seq) AS user_login
  FROM user_fields WHERE login IS NOT NULL AND name IS NOT NULL GROUP BY object_id
), times AS (
  SELECT ts, min(seq) AS timestamp_sk FROM final_rows WHERE ts IS NOT NULL GROUP BY ts
), candidates AS (
  SELECT seq, object_id AS order_key, final_status, restaurant_key, user_key, ts FROM first_final WHERE rn = 1
), resolved AS (
  SELECT c.*, v.version_id, u.user_sk, t.timestamp_sk,
         CASE WHEN v.version_id IS NULL THEN 'restaurant' WHEN u.user_sk IS NULL THEN 'user'
              WHEN t.timestamp_sk IS NULL THEN 'timestamp' END AS reason
  FROM candidates c
  LEFT JOIN rversions v ON v.restaurant_key = c.restaurant_key AND v.active_to = TIMESTAMP '2099-12-31 00:00:00'
  LEFT JOIN dm_users u ON u.user_id = c.user_key
  LEFT JOIN times t ON t.ts = c.ts
)
SELECT seq AS id, order_key, final_status AS order_status, version_id AS restaurant_id, timestamp_sk AS timestamp_id,
       user_sk AS user_id, restaurant_key, user_key, ts
FROM resolved WHERE reason IS NULL
