SELECT movie_id, title,
       avg(rating) FILTER (upper(gender) = 'M') AS male_avg,
       avg(rating) FILTER (upper(gender) = 'F') AS female_avg,
       title || chr(9) || 'Male_Avg: ' || coalesce(printf('%.2f', male_avg), 'N/A')
             || ', Female_Avg: ' || coalesce(printf('%.2f', female_avg), 'N/A') AS line
FROM titled_delivered_ratings JOIN delivered_users USING (user_id)
GROUP BY movie_id, title
