SELECT movie_id, title,
       avg(rating) FILTER (age <= 18) AS avg_0_18,
       avg(rating) FILTER (age BETWEEN 19 AND 35) AS avg_18_35,
       avg(rating) FILTER (age BETWEEN 36 AND 50) AS avg_35_50,
       avg(rating) FILTER (age > 50) AS avg_50_plus,
       title || chr(9) || '[0-18: ' || coalesce(printf('%.2f', avg_0_18), 'N/A')
             || ', 18-35: ' || coalesce(printf('%.2f', avg_18_35), 'N/A')
             || ', 35-50: ' || coalesce(printf('%.2f', avg_35_50), 'N/A')
             || ', 50+: ' || coalesce(printf('%.2f', avg_50_plus), 'N/A') || ']' AS line
FROM titled_delivered_ratings JOIN delivered_users USING (user_id)
WHERE age IS NOT NULL
GROUP BY movie_id, title
