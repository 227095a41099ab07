SELECT line_no, shard, integers[1] AS user_id, integers[2] AS movie_id,
       third_as_number AS rating, integers[4] AS ts
FROM line_fields
WHERE source = 'rating_lines' AND len(fields) >= 4
  AND integers[2] IS NOT NULL AND third_as_number IS NOT NULL
