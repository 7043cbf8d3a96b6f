-- Per-user hits, precision, recall and NDCG at 10 of the popularity lists.
WITH u AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
train AS (SELECT * FROM u WHERE ts < 1514764800),
test AS (SELECT * FROM u WHERE ts >= 1514764800),
top AS (SELECT item_id, count(*) AS n_rows FROM train GROUP BY item_id ORDER BY n_rows DESC, item_id LIMIT 10),
lists AS (
  SELECT us.user_id, CAST(row_number() OVER (PARTITION BY us.user_id ORDER BY t.n_rows DESC, t.item_id) AS INTEGER) AS rank,
         t.item_id, CAST(t.n_rows AS FLOAT) AS score
  FROM (SELECT DISTINCT user_id FROM train) us, top t),
gains AS (SELECT user_id, item_id, max(CAST(rating AS DOUBLE)) AS gain FROM test GROUP BY user_id, item_id),
per_list AS (
  SELECT l.user_id, count(DISTINCT CASE WHEN g.gain >= 4.0 THEN l.item_id END) AS hits,
         sum(coalesce(g.gain, 0.0) / log2(l.rank + 1.0)) AS dcg
  FROM lists l LEFT JOIN gains g ON g.user_id = l.user_id AND g.item_id = l.item_id GROUP BY l.user_id),
ideal AS (
  SELECT user_id, sum(gain / log2(pos + 1.0)) AS idcg FROM (
    SELECT user_id, gain, row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS pos FROM gains)
  WHERE pos <= 10 GROUP BY user_id),
nrel AS (SELECT user_id, count(*) FILTER (WHERE gain >= 4.0) AS n_relevant FROM gains GROUP BY user_id),
per_user AS (
  SELECT p.user_id, n.n_relevant, p.hits, p.hits / 10.0 AS precision,
         CASE WHEN n.n_relevant > 0 THEN p.hits / n.n_relevant END AS recall,
         CASE WHEN i.idcg > 0 THEN p.dcg / i.idcg END AS ndcg
  FROM per_list p JOIN nrel n ON n.user_id = p.user_id JOIN ideal i ON i.user_id = p.user_id)
SELECT user_id, CAST(n_relevant AS BIGINT) AS n_relevant, CAST(hits AS BIGINT) AS hits,
       CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall, ndcg
FROM per_user
