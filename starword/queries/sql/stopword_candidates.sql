WITH used AS (
    SELECT DISTINCT id, aspect, word FROM words WHERE id IS NOT NULL AND aspect IS NOT NULL
), widespread AS (
    SELECT word, count(DISTINCT id) AS num_reviews,
           count(DISTINCT id) / (SELECT count(DISTINCT id) FROM used) AS review_share
    FROM used
    GROUP BY word
), usual AS (
    SELECT aspect, count(DISTINCT id) / sum(count(DISTINCT id)) OVER () AS q FROM used GROUP BY aspect
), observed AS (
    SELECT word, aspect, count(*) / sum(count(*)) OVER (PARTITION BY word) AS p
    FROM used
    GROUP BY word, aspect
)
-- The aspects that a word never occurs with differ by their whole share, 1 - sum(q).
SELECT word, num_reviews, review_share, (sum(abs(p - q)) + 1 - sum(q)) / 2 AS aspect_skew
FROM widespread JOIN observed USING (word) JOIN usual USING (aspect)
WHERE review_share > 0.05
GROUP BY word, num_reviews, review_share
