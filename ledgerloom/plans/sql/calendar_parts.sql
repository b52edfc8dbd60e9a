WITH valid AS (
  SELECT seq, doc FROM order_docs WHERE json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'
), fields AS (
  SELECT seq,
         CASE WHEN json_type(doc, '$.final_status') = 'NULL' THEN NULL ELSE json_extract_string(doc, '$.final_status') END AS final_status,
         CASE WHEN json_type(doc, '$.date') = 'OBJECT' THEN json_extract_string(doc, '$.date."$date"')
              ELSE json_extract_string(doc, '$.date') END AS date_text
  FROM valid
), times AS (
  SELECT seq,
         CASE WHEN regexp_full_match(date_text, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(regexp_extract(date_text, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 1) || ' ' ||
                            regexp_extract(date_text, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 2) AS TIMESTAMP)
         END AS ts
  FROM fields
  WHERE final_status IN ('CLOSED', 'CANCELLED') AND date_text <> ''
)
SELECT DISTINCT ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M:%S') AS time
FROM times
WHERE ts IS NOT NULL
