-- Rated item ids that are missing from the catalogue.
SELECT r.item_id, count(*) AS n_rows, count(DISTINCT r.user_id) AS n_users, min(r.ts) AS first_ts, max(r.ts) AS last_ts
FROM ratings r
WHERE r.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = r.item_id)
GROUP BY r.item_id
