WITH votes AS (
    SELECT movie_id, first(rating ORDER BY ts DESC NULLS LAST, rating DESC) AS vote,
           count(DISTINCT rating) > 1 AS changed
    FROM usable_ratings
    WHERE user_id IS NOT NULL
    GROUP BY user_id, movie_id
)
SELECT movie_id, count(*) AS num_users, avg(vote) AS avg_rating,
       count(*) FILTER (changed) AS changed_users
FROM votes
GROUP BY movie_id
