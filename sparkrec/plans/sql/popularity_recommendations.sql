-- The ten most-rated train movies (ties by id) for every train user.
WITH u AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
train AS (SELECT * FROM u WHERE ts < 1514764800),
test AS (SELECT * FROM u WHERE ts >= 1514764800),
top AS (SELECT item_id, count(*) AS n_rows FROM train GROUP BY item_id ORDER BY n_rows DESC, item_id LIMIT 10),
lists AS (
  SELECT us.user_id, CAST(row_number() OVER (PARTITION BY us.user_id ORDER BY t.n_rows DESC, t.item_id) AS INTEGER) AS rank,
         t.item_id, CAST(t.n_rows AS FLOAT) AS score
  FROM (SELECT DISTINCT user_id FROM train) us, top t)
SELECT user_id, rank, item_id, score FROM lists
