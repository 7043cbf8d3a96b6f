-- Train cells with dense 0-based user and item positions.
WITH u AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
train AS (SELECT * FROM u WHERE ts < 1514764800),
test AS (SELECT * FROM u WHERE ts >= 1514764800),
cells AS (SELECT user_id, item_id, sum(CAST(rating AS DOUBLE)) AS value FROM train GROUP BY user_id, item_id)
SELECT c.user_id, c.item_id,
       CAST(dense_rank() OVER (ORDER BY c.user_id) - 1 AS INTEGER) AS user_idx,
       CAST(dense_rank() OVER (ORDER BY c.item_id) - 1 AS INTEGER) AS item_idx,
       c.value
FROM cells c
