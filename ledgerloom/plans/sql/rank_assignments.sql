WITH events AS (
  SELECT DISTINCT id, event_ts, event_type, event_value AS doc FROM outbox
  WHERE json_type(CASE WHEN json_valid(event_value) THEN event_value END) = 'OBJECT'
), transactions AS (
  SELECT id,
         CASE json_type(doc, '$.order_id') WHEN 'OBJECT' THEN json_extract_string(doc, '$.order_id."$oid"')
              WHEN 'ARRAY' THEN NULL ELSE json_extract_string(doc, '$.order_id') END AS order_id,
         try_cast(json_extract_string(doc, '$.user_id') AS BIGINT) AS user_id,
         CASE WHEN json_type(doc, '$.order_date') = 'OBJECT' THEN json_extract_string(doc, '$.order_date."$date"')
              ELSE json_extract_string(doc, '$.order_date') END AS date_text
  FROM events WHERE event_type = 'bonus_transaction'
), dated AS (
  SELECT id, order_id, user_id,
         CASE WHEN regexp_full_match(date_text, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(regexp_extract(date_text, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 1) || ' ' ||
                            regexp_extract(date_text, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 2) AS TIMESTAMP)
         END AS order_ts
  FROM transactions
), first_events AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) AS rn
  FROM dated WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_ts IS NOT NULL
), ranks AS (
  SELECT id, event_ts, try_cast(json_extract_string(doc, '$.user_id') AS BIGINT) AS user_id,
         try_cast(json_extract_string(doc, '$.rank_id') AS BIGINT) AS rank_id, json_extract_string(doc, '$.rank_name') AS rank_name
  FROM events WHERE event_type = 'user_rank'
), matched AS (
  SELECT o.order_id, o.user_id, o.order_ts, r.rank_id, r.rank_name, r.event_ts AS assigned_at,
         row_number() OVER (PARTITION BY o.order_id ORDER BY r.event_ts DESC NULLS LAST, r.id DESC) AS rn
  FROM first_events o LEFT JOIN ranks r ON r.user_id = o.user_id AND r.rank_id IS NOT NULL AND r.event_ts <= o.order_ts
  WHERE o.rn = 1
)
SELECT order_id, user_id, order_ts, rank_id, rank_name, assigned_at FROM matched WHERE rn = 1
