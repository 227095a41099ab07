SELECT id, word, category, aspect, sentiment FROM words
