-- Train before 2018-01-01 UTC, test on or after; NULL times dropped.
SELECT user_id, item_id, rating, ts, CASE WHEN ts < 1514764800 THEN 'train' ELSE 'test' END AS side
FROM ratings WHERE ts IS NOT NULL
