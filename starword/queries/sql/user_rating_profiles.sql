WITH favourites AS (
    SELECT user_id, genre AS top_genre
    FROM usable_ratings JOIN genre_entries USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS total_ratings, count(DISTINCT movie_id) AS num_movies,
       avg(rating) AS avg_rating, avg(m.avg_rating) AS crowd_avg, top_genre
FROM usable_ratings JOIN movie_totals m USING (movie_id) LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, top_genre
