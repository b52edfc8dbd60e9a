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
  SELECT object_id AS restaurant_key, name, update_ts AS active_from,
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
), orders AS (
  SELECT object_id AS order_key, final_status, restaurant_key, ts
  FROM first_final
  WHERE rn = 1
    AND restaurant_key IN (SELECT restaurant_key FROM current_names)
    AND user_key IN (SELECT object_id FROM users)
), events AS (
  SELECT DISTINCT id, event_value FROM outbox WHERE event_type = 'bonus_transaction'
), event_docs AS (
  SELECT id, CASE WHEN json_valid(event_value) THEN event_value END AS doc FROM events
), valid_events AS (
  SELECT id, doc,
         CASE json_type(doc, '$.order_id') WHEN 'OBJECT' THEN json_extract_string(doc, '$.order_id."$oid"')
              WHEN 'ARRAY' THEN NULL ELSE json_extract_string(doc, '$.order_id') END AS order_key
  FROM event_docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.product_payments') = 'ARRAY'
), lines AS (
  SELECT e.id, pos, e.order_key, json_extract(e.doc, '$.product_payments[' || pos || ']') AS line
  FROM valid_events e, LATERAL (SELECT unnest(range(CAST(json_array_length(e.doc, '$.product_payments') AS BIGINT))) AS pos)
  WHERE e.order_key IN (SELECT order_key FROM orders)
), line_fields AS (
  SELECT id, pos, order_key,
         CASE WHEN json_type(line, '$.product_id') IS NULL THEN ''
              ELSE CASE json_type(line, '$.product_id') WHEN 'OBJECT' THEN json_extract_string(line, '$.product_id."$oid"')
                        WHEN 'ARRAY' THEN NULL ELSE json_extract_string(line, '$.product_id') END END AS product_key,
         CASE WHEN json_type(line, '$.quantity') IS NULL THEN CAST(0 AS DECIMAL(38,10))
              ELSE try_cast(json_extract_string(line, '$.quantity') AS DECIMAL(38,10)) END AS quantity,
         CASE WHEN json_type(line, '$.price') IS NULL THEN CAST(0 AS DECIMAL(19,5))
              ELSE try_cast(json_extract_string(line, '$.price') AS DECIMAL(19,5)) END AS price,
         CASE WHEN json_type(line, '$.product_cost') IS NULL THEN CAST(0 AS DECIMAL(19,5))
              ELSE try_cast(json_extract_string(line, '$.product_cost') AS DECIMAL(19,5)) END AS product_cost,
         CASE WHEN json_type(line, '$.bonus_payment') IS NULL THEN CAST(0 AS DECIMAL(19,5))
              ELSE try_cast(json_extract_string(line, '$.bonus_payment') AS DECIMAL(19,5)) END AS bonus_payment,
         CASE WHEN json_type(line, '$.bonus_grant') IS NULL THEN CAST(0 AS DECIMAL(19,5))
              ELSE try_cast(json_extract_string(line, '$.bonus_grant') AS DECIMAL(19,5)) END AS bonus_grant
  FROM lines
), accepted AS (
  SELECT *, row_number() OVER (PARTITION BY order_key, product_key ORDER BY id, pos) AS rn
  FROM line_fields
  WHERE product_key IN (SELECT product_id FROM products)
    AND quantity IS NOT NULL AND price IS NOT NULL AND product_cost IS NOT NULL
    AND bonus_payment IS NOT NULL AND bonus_grant IS NOT NULL
), facts AS (
  SELECT order_key, product_cost, bonus_payment, bonus_grant FROM accepted WHERE rn = 1
), totals AS (
  SELECT o.restaurant_key, CAST(o.ts AS DATE) AS settlement_date,
         count(DISTINCT o.order_key) AS orders_count,
         sum(f.product_cost) AS total, sum(f.bonus_payment) AS paid, sum(f.bonus_grant) AS granted
  FROM facts f JOIN orders o ON f.order_key = o.order_key
  WHERE o.final_status = 'CLOSED'
  GROUP BY 1, 2
)
SELECT t.restaurant_key AS restaurant_id, t.settlement_date,
       CAST(t.total * 0.25 AS DECIMAL(33,7)) AS order_processing_fee,
       CAST(t.total - t.paid - t.total * 0.25 AS DECIMAL(33,7)) AS restaurant_reward_sum,
       CAST(t.total - t.total * 0.25 - (t.total - t.paid - t.total * 0.25) - t.paid AS DECIMAL(33,7)) AS balance_check
FROM totals t JOIN current_names n ON n.restaurant_key = t.restaurant_key
