-- Ratings joined to their catalogue movie.
SELECT r.item_id, r.user_id, r.rating, r.ts, m.title, m.genres
FROM ratings r JOIN movies m ON m.item_id = r.item_id
