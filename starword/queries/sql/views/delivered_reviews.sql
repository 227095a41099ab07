SELECT nullif(split_part(line, ';', 1), '') AS id,
       nullif(split_part(line, ';', 2), '') AS review,
       nullif(split_part(line, ';', 3), '') AS category,
       nullif(split_part(line, ';', 4), '') AS aspect,
       nullif(split_part(line, ';', 5), '') AS sentiment
FROM review_lines
WHERE line <> ''
