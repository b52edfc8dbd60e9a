WITH checked AS (
  SELECT seq, object_id, CASE WHEN json_valid(doc) THEN doc END AS doc,
         coalesce(json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT', false) AS ok
  FROM user_docs
), fields AS (
  SELECT seq, object_id, ok,
         CASE WHEN NOT ok THEN NULL
              WHEN json_type(doc, '$.login') IS NULL THEN ''
              ELSE json_extract_string(doc, '$.login') END AS login,
         CASE WHEN NOT ok THEN NULL
              WHEN json_type(doc, '$.name') IS NULL THEN ''
              ELSE json_extract_string(doc, '$.name') END AS name,
         ok AND (coalesce(json_type(doc, '$.login') = 'NULL', false) OR coalesce(json_type(doc, '$.name') = 'NULL', false)) AS has_null
  FROM checked
)
SELECT seq, object_id, login, name,
       CASE WHEN NOT ok THEN 'malformed' WHEN has_null THEN 'null_field' ELSE 'ok' END AS status
FROM fields
