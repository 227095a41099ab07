SELECT DISTINCT id, category, aspect, sentiment FROM reviews
