-- Pairs rated more than once: rows, exact copies, distinct values, ranges.
WITH copies AS (
  SELECT user_id, item_id, rating, ts, count(*) AS c FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
SELECT user_id, item_id, CAST(sum(c) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(c) FILTER (WHERE c >= 2), 0) AS BIGINT) AS n_exact,
       count(DISTINCT rating) AS n_values, min(rating) AS min_rating, max(rating) AS max_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM copies GROUP BY user_id, item_id HAVING sum(c) >= 2
