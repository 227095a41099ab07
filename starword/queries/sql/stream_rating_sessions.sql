WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM dated_ratings
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM gaps
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS total_ratings,
       avg(rating) AS avg_rating
FROM numbered
GROUP BY user_id, sitting
