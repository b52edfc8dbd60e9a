WITH events AS (
  SELECT DISTINCT id, event_value FROM outbox WHERE event_type = 'user_rank'
), parsed AS (
  SELECT id,
         try_cast(json_extract_string(event_value, '$.user_id') AS BIGINT) AS user_id,
         try_cast(json_extract_string(event_value, '$.rank_id') AS BIGINT) AS rank_id,
         json_extract_string(event_value, '$.rank_name') AS rank_name
  FROM events
  WHERE json_type(CASE WHEN json_valid(event_value) THEN event_value END) = 'OBJECT'
)
SELECT user_id, arg_max(rank_id, id) AS rank_id, arg_max(rank_name, id) AS rank_name, max(id) AS event_id
FROM parsed
WHERE user_id IS NOT NULL AND rank_id IS NOT NULL
GROUP BY user_id
