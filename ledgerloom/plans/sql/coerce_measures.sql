WITH events AS (
  SELECT DISTINCT id, event_value AS doc FROM outbox WHERE event_type = 'bonus_transaction'
), valid AS (
  SELECT id, doc FROM events
  WHERE json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' AND json_type(CASE WHEN json_valid(doc) THEN doc END, '$.product_payments') = 'ARRAY'
), lines AS (
  SELECT id, doc, pos, json_extract(doc, '$.product_payments[' || pos || ']') AS line
  FROM valid, LATERAL (SELECT unnest(range(CAST(json_array_length(doc, '$.product_payments') AS BIGINT))) AS pos)
)
SELECT id AS event_id, CAST(pos AS INTEGER) AS position,
       CASE json_type(doc, '$.order_id') WHEN 'OBJECT' THEN json_extract_string(doc, '$.order_id."$oid"')
            WHEN 'ARRAY' THEN NULL ELSE json_extract_string(doc, '$.order_id') END AS order_id,
       CASE json_type(line, '$.product_id') WHEN 'OBJECT' THEN json_extract_string(line, '$.product_id."$oid"')
            WHEN 'ARRAY' THEN NULL ELSE json_extract_string(line, '$.product_id') END AS product_id,
       CASE WHEN json_type(line, '$.quantity') IS NULL THEN 0
            ELSE CAST(trunc(try_cast(json_extract_string(line, '$.quantity') AS DECIMAL(38,10))) AS INTEGER) END AS quantity,
       CASE WHEN json_type(line, '$.price') IS NULL THEN CAST(0 AS DECIMAL(19,5))
            ELSE try_cast(json_extract_string(line, '$.price') AS DECIMAL(19,5)) END AS price,
       CASE WHEN json_type(line, '$.product_cost') IS NULL THEN CAST(0 AS DECIMAL(19,5))
            ELSE try_cast(json_extract_string(line, '$.product_cost') AS DECIMAL(19,5)) END AS product_cost,
       CASE WHEN json_type(line, '$.bonus_payment') IS NULL THEN CAST(0 AS DECIMAL(19,5))
            ELSE try_cast(json_extract_string(line, '$.bonus_payment') AS DECIMAL(19,5)) END AS bonus_payment,
       CASE WHEN json_type(line, '$.bonus_grant') IS NULL THEN CAST(0 AS DECIMAL(19,5))
            ELSE try_cast(json_extract_string(line, '$.bonus_grant') AS DECIMAL(19,5)) END AS bonus_grant
FROM lines
