WITH history AS (
    SELECT CAST(epoch_ms(ts * 1000) AS DATE) AS day, count(*) AS n
    FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND ts > 0 AND ts < 10000000000)
    GROUP BY 1
), expected AS (
    SELECT isodow(day) AS weekday, avg(n) AS expected FROM history GROUP BY 1
), feed AS (
    SELECT CAST(epoch_ms(ts * 1000) AS DATE) AS day, count(DISTINCT event_id) AS n
    FROM rating_events WHERE rating IS NOT NULL AND ts > 0 AND ts < 10000000000
    GROUP BY 1
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM feed
), compared AS (
    SELECT days.day, coalesce(feed.n, 0) AS n_ratings, expected, coalesce(feed.n, 0) / expected AS ratio
    FROM days LEFT JOIN feed ON feed.day = days.day LEFT JOIN expected ON weekday = isodow(days.day)
)
SELECT *, coalesce(ratio < (SELECT median(ratio) FROM compared) / 2, false) AS is_gap FROM compared
