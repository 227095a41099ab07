WITH votes AS (
    SELECT occupation, genre, count(*) AS total_ratings, avg(rating) AS avg_rating,
           (count(*) / sum(count(*)) OVER (PARTITION BY occupation))
               / (sum(count(*)) OVER (PARTITION BY genre) / sum(count(*)) OVER ()) AS lift
    FROM usable_ratings JOIN current_users USING (user_id) JOIN genre_entries USING (movie_id)
    WHERE occupation IS NOT NULL
    GROUP BY occupation, genre
)
SELECT *,
       row_number() OVER (PARTITION BY occupation ORDER BY round(lift, 9) DESC, genre)::INTEGER AS place
FROM votes
WHERE total_ratings >= 5
QUALIFY place <= 5
