SELECT movie_id, count(*) AS total_ratings, min(rating) AS min_rating,
       quantile_cont(rating, 0.25) AS lower_quartile, quantile_cont(rating, 0.5) AS median_rating,
       quantile_cont(rating, 0.75) AS upper_quartile, max(rating) AS max_rating,
       first(rating ORDER BY times_given DESC, rating) AS mode_rating,
       stddev_samp(rating) AS stddev_rating
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS times_given FROM usable_ratings)
GROUP BY movie_id
