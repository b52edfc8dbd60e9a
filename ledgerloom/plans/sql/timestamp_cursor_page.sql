WITH past AS (
  SELECT * FROM order_docs
  WHERE update_ts > TIMESTAMP '2025-03-01 00:00:00'
     OR (update_ts = TIMESTAMP '2025-03-01 00:00:00' AND object_id > '')
), top_rows AS (
  SELECT update_ts, object_id FROM past ORDER BY update_ts, object_id, seq LIMIT 1000
), last_pair AS (
  SELECT update_ts, object_id FROM top_rows ORDER BY update_ts DESC, object_id DESC LIMIT 1
)
SELECT p.seq, p.object_id, p.update_ts, p.doc
FROM past p, last_pair l
WHERE p.update_ts < l.update_ts OR (p.update_ts = l.update_ts AND p.object_id <= l.object_id)
