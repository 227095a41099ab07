SELECT * FROM sentiment_words_report
