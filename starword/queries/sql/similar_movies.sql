WITH normed AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm FROM pair_ratings
), neighbours AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_users,
           sum(a.rating * b.rating) / (a.norm * b.norm) AS similarity
    FROM normed a JOIN normed b USING (user_id)
    WHERE a.movie_id <> b.movie_id AND a.norm > 0 AND b.norm > 0
    GROUP BY a.movie_id, b.movie_id, a.norm, b.norm
    HAVING count(*) >= 5
)
SELECT *, row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INTEGER AS place
FROM neighbours
QUALIFY place <= 5
