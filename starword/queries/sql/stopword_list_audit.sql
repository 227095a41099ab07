SELECT stopword, count(*) AS times_listed,
       stopword = lower(stopword) AND regexp_full_match(stopword, '[^ ",()*]+') AS can_match,
       (SELECT count(*) FROM tokens WHERE word = stopword) AS tokens_removed
FROM stopwords
WHERE stopword IS NOT NULL
GROUP BY stopword
