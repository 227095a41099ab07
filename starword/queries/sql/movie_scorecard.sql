SELECT movie_id, coalesce(title, 'UnknownMovie(' || movie_id || ')') AS title,
       count(rating) AS total_ratings, avg(rating) AS avg_rating,
       avg(rating) FILTER (gender = 'M') AS male_avg,
       avg(rating) FILTER (gender = 'F') AS female_avg,
       avg(rating) FILTER (age_group = '0-18') AS avg_0_18,
       avg(rating) FILTER (age_group = '18-35') AS avg_18_35,
       avg(rating) FILTER (age_group = '35-50') AS avg_35_50,
       avg(rating) FILTER (age_group = '50+') AS avg_50_plus
FROM usable_ratings LEFT JOIN current_users USING (user_id) FULL JOIN current_movies USING (movie_id)
GROUP BY 1, 2
