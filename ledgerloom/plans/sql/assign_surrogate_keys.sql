SELECT object_id, row_number() OVER (ORDER BY min(seq), object_id) AS id, min(seq) AS first_seq
FROM order_docs
GROUP BY object_id
