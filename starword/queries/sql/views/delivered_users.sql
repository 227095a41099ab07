SELECT integers[1] AS user_id,
       arg_max_null(fields[2], line_no) AS gender,
       arg_max(TRY_CAST(integers[3] AS INTEGER), line_no) AS age,
       arg_max_null(TRY_CAST(integers[4] AS INTEGER), line_no) AS occupation,
       arg_max_null(nullif(fields[5], ''), line_no) AS zip
FROM line_fields
WHERE source = 'user_lines' AND len(fields) >= 2 AND integers[1] IS NOT NULL
GROUP BY 1
