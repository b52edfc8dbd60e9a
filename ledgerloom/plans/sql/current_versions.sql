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
  SELECT seq AS id, object_id AS restaurant_id, name AS restaurant_name, update_ts AS active_from,
         coalesce(lead(update_ts) OVER (PARTITION BY object_id ORDER BY seq), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM rapplied WHERE prev_name IS NULL OR prev_name <> name
)
SELECT restaurant_id, restaurant_name, active_from FROM rversions WHERE active_to = TIMESTAMP '2099-12-31 00:00:00'
