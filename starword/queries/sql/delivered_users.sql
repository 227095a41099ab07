SELECT * FROM delivered_users
