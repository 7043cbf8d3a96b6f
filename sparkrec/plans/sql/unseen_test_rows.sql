-- Test rows that models cannot score, by cause.
WITH u AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
train AS (SELECT * FROM u WHERE ts < 1514764800),
test AS (SELECT * FROM u WHERE ts >= 1514764800),
flagged AS (
  SELECT user_id IN (SELECT user_id FROM train) AS uk, item_id IN (SELECT item_id FROM train) AS ik FROM test)
SELECT count(*) AS test_rows,
       count(*) FILTER (WHERE NOT uk) AS unseen_user_rows,
       count(*) FILTER (WHERE NOT ik) AS unseen_item_rows,
       count(*) FILTER (WHERE NOT (uk AND ik)) AS dropped_rows,
       count(*) FILTER (WHERE uk AND ik) AS kept_rows,
       coalesce(CAST(count(*) FILTER (WHERE NOT (uk AND ik)) AS DOUBLE) / nullif(count(*), 0), 0.0) AS dropped_share
FROM flagged
