-- Headline figures of the raw ratings and the catalogue.
SELECT count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) + max(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) AS n_movies,
       (SELECT count(*) FROM movies) AS n_titles,
       min(CAST(rating AS DOUBLE)) AS min_rating,
       max(CAST(rating AS DOUBLE)) AS max_rating,
       avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM ratings
