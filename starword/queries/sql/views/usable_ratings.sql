SELECT * FROM ratings WHERE movie_id IS NOT NULL AND isfinite(rating)
