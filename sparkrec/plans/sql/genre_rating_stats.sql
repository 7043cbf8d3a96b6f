-- Rating volume and mean per trimmed, lower-cased genre.
WITH g AS (
  SELECT DISTINCT item_id, lower(trim(piece)) AS genre
  FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
  WHERE lower(trim(piece)) <> ''),
per_item AS (
  SELECT item_id, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS s FROM ratings
  WHERE rating IS NOT NULL GROUP BY item_id)
SELECT g.genre, count(DISTINCT g.item_id) AS n_movies, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_ratings,
       sum(p.s) / nullif(sum(p.n), 0) AS avg_rating
FROM g LEFT JOIN per_item p ON p.item_id = g.item_id GROUP BY g.genre
