WITH scored AS (
    SELECT movie_id, title, total_ratings, avg_rating,
           (rating_sum + 5 * (SELECT avg(rating) FROM usable_ratings)) / (total_ratings + 5) AS score
    FROM movie_totals
)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS place FROM scored
