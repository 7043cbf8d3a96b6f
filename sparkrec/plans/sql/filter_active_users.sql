-- Every row of users with at least 20 non-null ratings.
SELECT user_id, item_id, rating, ts FROM ratings
WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(rating) >= 20)
