WITH counts AS (
    SELECT 'category' AS report, category AS item, count(DISTINCT id) AS total
    FROM reviews GROUP BY category
    UNION ALL
    SELECT 'aspect', aspect, count(DISTINCT id) FROM reviews GROUP BY aspect
)
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY total DESC, item NULLS FIRST) AS line_no,
       concat(item, ';', total) AS line
FROM counts
