-- Shape and density of the train matrix (usable rows before 2018-01-01 UTC).
WITH cells AS (
  SELECT DISTINCT user_id, item_id FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts < 1514764800)
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_cells,
       coalesce(100.0 * count(*) / nullif(CAST(count(DISTINCT user_id) * count(DISTINCT item_id) AS DOUBLE), 0), 0.0) AS density_pct
FROM cells
