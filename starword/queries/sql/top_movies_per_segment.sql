SELECT gender, age_group, movie_id, title, c.avg_rating, c.total_ratings,
       row_number() OVER (
           PARTITION BY gender, age_group ORDER BY c.avg_rating DESC, movie_id)::INTEGER AS place
FROM segment_candidates c JOIN movie_totals USING (movie_id)
QUALIFY place <= 5
