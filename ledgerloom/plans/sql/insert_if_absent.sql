SELECT object_id, min(seq) AS seq, arg_min(update_ts, seq) AS update_ts, arg_min(doc, seq) AS doc
FROM user_docs
WHERE json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'
GROUP BY object_id
