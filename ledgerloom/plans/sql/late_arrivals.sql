WITH exports AS (
  SELECT 'user_docs' AS source, seq, object_id, update_ts FROM user_docs
  UNION ALL SELECT 'restaurant_docs', seq, object_id, update_ts FROM restaurant_docs
  UNION ALL SELECT 'order_docs', seq, object_id, update_ts FROM order_docs
), seen AS (
  SELECT *, max(update_ts) OVER (PARTITION BY source, object_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
  FROM exports
)
SELECT source, seq, object_id, update_ts, newest_ts,
       CAST(floor((epoch_us(newest_ts) - epoch_us(update_ts)) / 1000000) AS BIGINT) AS late_seconds
FROM seen WHERE newest_ts > update_ts
