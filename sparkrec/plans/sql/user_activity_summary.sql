-- Min, max, truncated exact median and mean of non-null ratings per user.
WITH per_user AS (SELECT user_id, count(rating) AS n FROM ratings GROUP BY user_id)
SELECT min(n) AS min_ratings_per_user,
       max(n) AS max_ratings_per_user,
       CAST(floor(quantile_cont(n, 0.5)) AS BIGINT) AS median_ratings_per_user,
       avg(CAST(n AS DOUBLE)) AS mean_ratings_per_user
FROM per_user
