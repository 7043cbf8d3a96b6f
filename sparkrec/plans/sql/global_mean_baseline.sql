-- The train mean scored against every test row.
WITH u AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
train AS (SELECT * FROM u WHERE ts < 1514764800),
test AS (SELECT * FROM u WHERE ts >= 1514764800)
SELECT sqrt(avg(power((SELECT avg(CAST(rating AS DOUBLE)) FROM train) - CAST(rating AS DOUBLE), 2))) AS rmse,
       avg(abs((SELECT avg(CAST(rating AS DOUBLE)) FROM train) - CAST(rating AS DOUBLE))) AS mae,
       (SELECT avg(CAST(rating AS DOUBLE)) FROM train) AS global_mean,
       count(*) AS n_scored
FROM test
