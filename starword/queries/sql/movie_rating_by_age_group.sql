SELECT movie_id, title,
       avg(rating) FILTER (age_group = '0-18') AS avg_0_18,
       avg(rating) FILTER (age_group = '18-35') AS avg_18_35,
       avg(rating) FILTER (age_group = '35-50') AS avg_35_50,
       avg(rating) FILTER (age_group = '50+') AS avg_50_plus
FROM usable_ratings JOIN current_users USING (user_id) JOIN movie_totals USING (movie_id)
WHERE age IS NOT NULL
GROUP BY movie_id, title
