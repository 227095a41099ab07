WITH monthly AS (
    SELECT genre, date_trunc('month', rating_date)::DATE AS month_start, count(*) AS n,
           sum(rating) AS total
    FROM dated_ratings JOIN genre_entries USING (movie_id)
    GROUP BY 1, 2
)
SELECT genre, m.month_start, m.n AS total_ratings, m.total / m.n AS avg_rating,
       max(e.total / e.n) FILTER (e.month_start = m.month_start - INTERVAL 1 MONTH) AS previous_avg,
       sum(e.total) / sum(e.n) AS trailing_avg
FROM monthly m JOIN monthly e USING (genre)
WHERE e.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start
GROUP BY genre, m.month_start, m.n, m.total
