SELECT ratings.*, given_gender AS gender, age FROM ratings JOIN current_users USING (user_id)
