SELECT user_id, age, nullif(age_group, 'unknown') AS age_group FROM current_users
