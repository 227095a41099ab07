WITH opinions AS (
    SELECT sentiment, id, aspect,
           count(*) OVER (PARTITION BY sentiment, aspect) AS with_aspect,
           count(DISTINCT id) OVER (PARTITION BY sentiment) AS with_sentiment
    FROM reviews
    WHERE id IS NOT NULL AND aspect IS NOT NULL AND sentiment IN ('positive', 'negative')
    GROUP BY sentiment, id, aspect
)
SELECT sentiment, a.aspect, b.aspect AS other_aspect, count(*) AS num_reviews,
       count(*) / a.with_aspect AS confidence, confidence * a.with_sentiment / b.with_aspect AS lift
FROM opinions a JOIN opinions b USING (sentiment, id)
WHERE a.aspect <> b.aspect
GROUP BY sentiment, a.aspect, b.aspect, a.with_aspect, b.with_aspect, a.with_sentiment
