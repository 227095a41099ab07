SELECT user_id, movie_id, avg_rating AS segment_avg,
       row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, movie_id)::INTEGER AS place
FROM current_users
JOIN segment_candidates USING (gender, age_group)
ANTI JOIN usable_ratings USING (user_id, movie_id)
QUALIFY place <= 5
