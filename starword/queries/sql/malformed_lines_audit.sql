WITH judged AS (
    SELECT source, line_no, line,
           CASE WHEN body = '' THEN 'blank'
                WHEN len(fields) < 4 THEN 'too_few_fields'
                WHEN integers[2] IS NULL THEN 'bad_id'
                WHEN third_as_number IS NULL THEN 'bad_rating' END AS reason
    FROM line_fields WHERE source = 'rating_lines'
    UNION ALL
    SELECT source, line_no, line,
           CASE WHEN body = '' THEN 'blank'
                WHEN len(fields) < 2 THEN 'too_few_fields'
                WHEN integers[1] IS NULL THEN 'bad_id'
                WHEN TRY_CAST(integers[3] AS INTEGER) IS NULL THEN 'bad_age' END
    FROM line_fields WHERE source = 'user_lines'
    UNION ALL
    SELECT 'movie_lines', line_no, line,
           CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
                WHEN line NOT LIKE '%,%,%' THEN 'too_few_fields'
                WHEN movie_id IS NULL THEN 'bad_id' END
    FROM movie_line_parts
    UNION ALL
    SELECT 'review_lines', line_no, line,
           CASE WHEN line = '' THEN 'blank'
                WHEN len(string_split(line, ';')) < 5 THEN 'too_few_fields'
                WHEN len(string_split(line, ';')) > 5 THEN 'too_many_fields' END
    FROM review_lines
)
SELECT * FROM judged WHERE reason IS NOT NULL
