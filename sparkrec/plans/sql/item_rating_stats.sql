-- Per catalogue movie rating activity, unrated movies included.
WITH per_item AS (
  SELECT item_id, count(*) AS n_rows, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
         avg(CAST(rating AS DOUBLE)) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
  FROM ratings GROUP BY item_id)
SELECT m.item_id, m.title, m.genres,
       coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_ratings, 0) AS n_ratings, coalesce(p.n_users, 0) AS n_users,
       p.avg_rating, p.first_ts, p.last_ts
FROM movies m LEFT JOIN per_item p ON p.item_id = m.item_id
