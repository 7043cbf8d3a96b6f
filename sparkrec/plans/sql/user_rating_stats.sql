-- Per user rating activity.
SELECT user_id, count(*) AS n_rows, count(rating) AS n_ratings, count(DISTINCT item_id) AS n_items,
       avg(CAST(rating AS DOUBLE)) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
