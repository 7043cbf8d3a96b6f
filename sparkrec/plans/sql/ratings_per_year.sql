-- Rating volume per UTC calendar year of plausible epoch-second times.
WITH per_year AS (
  SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year,
         count(*) AS n_rows, count(DISTINCT user_id) AS n_users, avg(CAST(rating AS DOUBLE)) AS avg_rating
  FROM ratings WHERE ts >= 0 AND ts <= 9999999999 GROUP BY 1)
SELECT year, n_rows, n_users, avg_rating,
       CAST(sum(n_rows) OVER (ORDER BY year) AS DOUBLE) / sum(n_rows) OVER () AS cum_share
FROM per_year
