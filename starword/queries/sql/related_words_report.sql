SELECT * FROM category_words_report
