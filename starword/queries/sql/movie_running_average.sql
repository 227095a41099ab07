SELECT movie_id, rating_date, count(*) AS day_ratings, avg(rating) AS day_avg,
       (sum(count(*)) OVER so_far)::BIGINT AS total_ratings,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS avg_rating
FROM dated_ratings
GROUP BY movie_id, rating_date
WINDOW so_far AS (PARTITION BY movie_id ORDER BY rating_date)
