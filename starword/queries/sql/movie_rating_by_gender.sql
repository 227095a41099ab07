SELECT movie_id, title,
       avg(rating) FILTER (gender = 'M') AS male_avg, avg(rating) FILTER (gender = 'F') AS female_avg
FROM usable_ratings JOIN current_users USING (user_id) JOIN movie_totals USING (movie_id)
GROUP BY movie_id, title
