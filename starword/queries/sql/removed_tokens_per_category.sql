SELECT category, count(*) AS tokens_removed
FROM tokens SEMI JOIN stopwords ON word = stopword
GROUP BY category
