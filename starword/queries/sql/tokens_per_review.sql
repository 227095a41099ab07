SELECT id, count(*) AS num_tokens FROM tokens GROUP BY id
