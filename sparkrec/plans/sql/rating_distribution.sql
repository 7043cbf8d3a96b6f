-- Rows per rating value, NULL first.
SELECT rating, count(*) AS count FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
