SELECT id, count(*) AS num_annotations,
       list_sort(list_distinct(list(CASE WHEN sentiment = 'positive' THEN aspect END))) AS praised,
       list_sort(list_distinct(list(CASE WHEN sentiment = 'negative' THEN aspect END))) AS criticised,
       CASE WHEN bool_or(sentiment = 'positive') AND bool_or(sentiment = 'negative') THEN 'mixed'
            WHEN bool_or(sentiment = 'positive') THEN 'positive'
            WHEN bool_or(sentiment = 'negative') THEN 'negative'
            ELSE 'none' END AS verdict
FROM (SELECT DISTINCT id, category, aspect, sentiment FROM reviews WHERE id IS NOT NULL)
GROUP BY id
