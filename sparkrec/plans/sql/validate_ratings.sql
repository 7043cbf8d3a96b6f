-- Every row with its first rejection reason; n-1 of n identical clean rows are repeats.
WITH checked AS (
  SELECT r.user_id, r.item_id, r.rating, r.ts,
    CASE WHEN r.item_id IS NULL THEN 'null_item'
         WHEN r.rating IS NULL THEN 'null_rating'
         WHEN r.ts IS NULL THEN 'null_ts'
         WHEN NOT (r.rating * 2 BETWEEN 1 AND 10 AND r.rating * 2 = floor(r.rating * 2)) THEN 'off_scale'
         WHEN r.ts <= 0 OR r.ts >= 10000000000 THEN 'bad_ts'
         WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = r.item_id) THEN 'unknown_item'
    END AS reason
  FROM ratings r)
SELECT user_id, item_id, rating, ts,
  CASE WHEN reason IS NOT NULL THEN reason
       WHEN row_number() OVER (PARTITION BY user_id, item_id, rating, ts, reason ORDER BY user_id) > 1 THEN 'repeat'
  END AS reason
FROM checked
