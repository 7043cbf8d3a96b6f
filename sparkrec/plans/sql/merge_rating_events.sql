-- Deduplicated snapshot with the change feed applied: last event per pair by (ts, event_id) wins.
WITH snap AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
    FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL) WHERE rn = 1),
ev AS (
  SELECT event_id, min(user_id) AS user_id, min(item_id) AS item_id, min(rating) AS rating, min(ts) AS ts
  FROM rating_events GROUP BY event_id),
last_ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) AS rn FROM ev)
  WHERE rn = 1)
SELECT s.user_id, s.item_id, s.rating, s.ts FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM last_ev e WHERE e.user_id = s.user_id AND e.item_id = s.item_id)
UNION ALL
SELECT user_id, item_id, rating, ts FROM last_ev WHERE rating IS NOT NULL
