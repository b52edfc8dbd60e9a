WITH landed AS (
  SELECT doc, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, seq DESC) AS rn, object_id
  FROM order_docs WHERE json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'
), orders AS (
  SELECT object_id, doc,
         CASE json_type(doc, '$.restaurant.id') WHEN 'OBJECT' THEN json_extract_string(doc, '$.restaurant.id."$oid"')
              WHEN 'ARRAY' THEN NULL ELSE json_extract_string(doc, '$.restaurant.id') END AS restaurant_key
  FROM landed WHERE rn = 1
), entries AS (
  SELECT object_id, restaurant_key, pos, json_extract(doc, '$.statuses[' || pos || ']') AS entry
  FROM orders, LATERAL (SELECT unnest(range(CAST(json_array_length(doc, '$.statuses') AS BIGINT))) AS pos)
  WHERE restaurant_key IS NOT NULL AND json_type(doc, '$.statuses') = 'ARRAY'
), texts AS (
  SELECT *, CASE WHEN json_type(entry, '$.dttm') = 'OBJECT' THEN json_extract_string(entry, '$.dttm."$date"')
                 ELSE json_extract_string(entry, '$.dttm') END AS time_text
  FROM entries WHERE json_type(entry, '$.status') = 'VARCHAR'
), timed AS (
  SELECT object_id, restaurant_key, pos, json_extract_string(entry, '$.status') AS status,
         CASE WHEN regexp_full_match(time_text, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(replace(substr(time_text, 1, 19), 'T', ' ') AS TIMESTAMP) END AS entered
  FROM texts
), stays AS (
  SELECT restaurant_key, CAST(entered AS DATE) AS day, status,
         epoch(lead(entered) OVER (PARTITION BY object_id ORDER BY entered, pos)) - epoch(entered) AS seconds
  FROM timed WHERE entered IS NOT NULL
)
SELECT restaurant_key, day, status, count(*) AS stays,
       CAST(quantile_disc(seconds, 0.5) AS BIGINT) AS median_seconds,
       CAST(quantile_disc(seconds, 0.9) AS BIGINT) AS p90_seconds, CAST(max(seconds) AS BIGINT) AS longest_seconds
FROM stays WHERE seconds IS NOT NULL
GROUP BY restaurant_key, day, status
