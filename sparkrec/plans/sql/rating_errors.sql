-- Errors of per-movie train means on test rows of trained movies.
WITH u AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
train AS (SELECT * FROM u WHERE ts < 1514764800),
test AS (SELECT * FROM u WHERE ts >= 1514764800),
means AS (SELECT item_id, avg(CAST(rating AS DOUBLE)) AS p FROM train GROUP BY item_id)
SELECT sqrt(avg(power(m.p - CAST(t.rating AS DOUBLE), 2))) AS rmse, avg(abs(m.p - CAST(t.rating AS DOUBLE))) AS mae,
       count(*) AS n_scored
FROM test t JOIN means m ON m.item_id = t.item_id
