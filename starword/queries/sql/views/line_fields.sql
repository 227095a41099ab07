-- The comma-separated fields of rating and user lines: trimmed, and read as integers.
WITH lines AS (
    SELECT 'rating_lines' AS source, line_no, shard, line FROM rating_lines
    UNION ALL
    SELECT 'user_lines', line_no, NULL, line FROM user_lines
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body FROM lines
), cut AS (
    SELECT *, [regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               FOR piece IN string_split(rtrim(body, ','), ',')] AS fields
    FROM trimmed
)
SELECT *,
       [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN TRY_CAST(field AS BIGINT) END
        FOR field IN fields] AS integers,
       CASE WHEN regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(fields[3] AS DOUBLE))
            THEN TRY_CAST(fields[3] AS DOUBLE) END AS third_as_number
FROM cut
