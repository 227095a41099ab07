WITH busy_days AS (
    SELECT movie_id, rating_date, count(*) AS day_ratings, avg(rating) AS day_avg
    FROM dated_ratings
    GROUP BY movie_id, rating_date
    HAVING count(*) >= 10
)
SELECT d.*, count(r.rating) AS prior_ratings, avg(r.rating) AS prior_avg
FROM busy_days d
LEFT JOIN dated_ratings r
       ON r.movie_id = d.movie_id AND r.rating_date BETWEEN d.rating_date - 30 AND d.rating_date - 1
GROUP BY d.movie_id, d.rating_date, day_ratings, day_avg
HAVING 6 * day_ratings > count(r.rating)
