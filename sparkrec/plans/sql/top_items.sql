-- The ten most-rated catalogue movies with at least 50 non-null ratings.
WITH per_item AS (
  SELECT item_id, count(rating) AS num_ratings, avg(CAST(rating AS DOUBLE)) AS avg_rating
  FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(rating) >= 50)
SELECT CAST(row_number() OVER (ORDER BY p.num_ratings DESC, p.item_id) AS INTEGER) AS rank,
       p.item_id, m.title, p.num_ratings, p.avg_rating
FROM per_item p JOIN movies m ON m.item_id = p.item_id
ORDER BY p.num_ratings DESC, p.item_id
LIMIT 10
