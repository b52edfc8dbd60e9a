WITH valid AS (
  SELECT seq, object_id, doc FROM order_docs
  WHERE json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' AND json_type(CASE WHEN json_valid(doc) THEN doc END, '$.date') IS NOT NULL
), texts AS (
  SELECT seq, object_id,
         CASE WHEN json_type(doc, '$.date') = 'OBJECT' THEN json_extract_string(doc, '$.date."$date"')
              ELSE json_extract_string(doc, '$.date') END AS date_text
  FROM valid
)
SELECT seq, object_id, date_text,
       CASE WHEN regexp_full_match(date_text, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?')
            THEN try_cast(regexp_extract(date_text, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 1) || ' ' ||
                          regexp_extract(date_text, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 2) AS TIMESTAMP)
       END AS ts
FROM texts
