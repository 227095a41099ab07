WITH sides AS (
    SELECT movie_id, gender, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance,
           count(DISTINCT rating) > 1 AS varies
    FROM usable_ratings JOIN current_users USING (user_id)
    GROUP BY movie_id, gender
    HAVING count(*) >= 5
)
SELECT movie_id, m.n AS male_ratings, f.n AS female_ratings, m.mean AS male_avg,
       f.mean AS female_avg, m.mean - f.mean AS gap,
       CASE WHEN m.varies OR f.varies THEN gap / sqrt(m.variance / m.n + f.variance / f.n) END AS t_value
FROM sides m JOIN sides f USING (movie_id)
WHERE m.gender = 'M' AND f.gender = 'F'
