-- Ratings of new users or movies, predicted from ratings of movies with similar genres.
WITH usable AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
train AS (SELECT * FROM usable WHERE ts < 1514764800),
unseen AS (
  SELECT *, user_id IN (SELECT user_id FROM train) AS known FROM usable
  WHERE ts >= 1514764800
    AND NOT (user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train))),
listed AS (
  SELECT DISTINCT item_id, lower(trim(piece)) AS genre
  FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
  WHERE lower(trim(piece)) NOT IN ('', '(no genres listed)')),
weighted AS (SELECT *, 1 / sqrt(count(*) OVER (PARTITION BY item_id)) AS weight FROM listed),
profiles AS (
  SELECT user_id, genre, sum(CAST(rating AS DOUBLE) * weight) AS r, sum(weight) AS w
  FROM train JOIN weighted USING (item_id) GROUP BY GROUPING SETS ((user_id, genre), (genre))),
predicted AS (
  SELECT u.user_id, u.item_id, sum(p.r) / sum(p.w) AS prediction
  FROM (SELECT DISTINCT user_id, item_id, known FROM unseen) u
  JOIN listed l ON l.item_id = u.item_id
  JOIN profiles p ON p.genre = l.genre AND p.user_id IS NOT DISTINCT FROM CASE WHEN u.known THEN u.user_id END
  GROUP BY u.user_id, u.item_id)
SELECT u.user_id, u.item_id, u.rating, u.ts,
       coalesce(p.prediction, (SELECT avg(CAST(rating AS DOUBLE)) FROM train)) AS prediction
FROM unseen u LEFT JOIN predicted p USING (user_id, item_id)
