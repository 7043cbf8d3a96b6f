-- Per user, the sorted distinct test movies rated 4.0 or higher.
WITH u AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
train AS (SELECT * FROM u WHERE ts < 1514764800),
test AS (SELECT * FROM u WHERE ts >= 1514764800)
SELECT user_id, list_sort(list(DISTINCT item_id)) AS relevant_items FROM test WHERE rating >= 4.0 GROUP BY user_id
