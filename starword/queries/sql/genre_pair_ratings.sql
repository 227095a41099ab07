WITH pairs AS (
    SELECT DISTINCT movie_id, a.genre AS genre_a, b.genre AS genre_b
    FROM genre_entries a JOIN genre_entries b USING (movie_id)
    WHERE a.genre < b.genre
)
SELECT genre_a, genre_b, count(DISTINCT movie_id) AS num_movies, count(*) AS total_ratings,
       avg(rating) AS avg_rating
FROM usable_ratings JOIN pairs USING (movie_id)
GROUP BY genre_a, genre_b
