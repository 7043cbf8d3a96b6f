-- Active-user filter (20 non-null ratings) and time split at 2018-01-01 UTC.
WITH per_user AS (
  SELECT user_id, count(*) AS n_rows, count(rating) AS n_ratings,
         count(*) FILTER (WHERE ts < 1514764800) AS n_train,
         count(*) FILTER (WHERE ts >= 1514764800) AS n_test
  FROM ratings GROUP BY user_id)
SELECT count(*) AS users_before,
       CAST(sum(n_rows) AS BIGINT) AS rows_before,
       count(*) FILTER (WHERE n_ratings >= 20) AS users_after,
       CAST(coalesce(sum(n_rows) FILTER (WHERE n_ratings >= 20), 0) AS BIGINT) AS rows_after,
       CAST(coalesce(sum(n_train) FILTER (WHERE n_ratings >= 20), 0) AS BIGINT) AS train_rows,
       CAST(coalesce(sum(n_test) FILTER (WHERE n_ratings >= 20), 0) AS BIGINT) AS test_rows
FROM per_user
