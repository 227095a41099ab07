SELECT * FROM tokens ANTI JOIN stopwords ON word = stopword
