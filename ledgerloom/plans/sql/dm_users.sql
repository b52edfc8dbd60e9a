WITH valid AS (
  SELECT seq, object_id, doc FROM user_docs WHERE json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'
), fields AS (
  SELECT seq, object_id,
         CASE WHEN json_type(doc, '$.login') IS NULL THEN '' ELSE json_extract_string(doc, '$.login') END AS login,
         CASE WHEN json_type(doc, '$.name') IS NULL THEN '' ELSE json_extract_string(doc, '$.name') END AS name
  FROM valid
)
SELECT min(seq) AS id, object_id AS user_id, arg_min(login, seq) AS user_login, arg_min(name, seq) AS user_name
FROM fields
WHERE login IS NOT NULL AND name IS NOT NULL
GROUP BY object_id
