WITH valid AS (
  SELECT seq, object_id, doc FROM order_docs WHERE json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'
), fields AS (
  SELECT seq, object_id,
         CASE WHEN json_type(doc, '$.final_status') = 'NULL' THEN NULL ELSE json_extract_string(doc, '$.final_status') END AS final_status,
         CASE WHEN json_type(doc, '$.date') = 'OBJECT' THEN json_extract_string(doc, '$.date."$date"')
              ELSE json_extract_string(doc, '$.date') END AS date_text
  FROM valid
)
SELECT seq, object_id, final_status, date_text
FROM fields
WHERE final_status IN ('CLOSED', 'CANCELLED') AND date_text <> ''
