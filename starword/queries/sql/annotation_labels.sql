SELECT id AS review_id, category, aspect, sentiment FROM reviews
