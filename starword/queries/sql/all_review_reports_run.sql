SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY total DESC, item NULLS FIRST) AS line_no,
       concat(item, ';', total) AS line
FROM statistics_report
UNION ALL
SELECT 'top_' || sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY aspect NULLS FIRST),
       concat(aspect, ';', num_reviews)
FROM leaders_report
UNION ALL
SELECT sentiment || '_words',
       row_number() OVER (PARTITION BY sentiment ORDER BY category NULLS FIRST, place),
       concat(category, ';', word, ';', freq)
FROM sentiment_words_report
UNION ALL
SELECT 'related_words', row_number() OVER (ORDER BY category NULLS FIRST, place),
       concat(category, ';', word, ';', freq)
FROM category_words_report
