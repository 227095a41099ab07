-- Every token of every annotation, with its position and the two tokens after it.
SELECT id, review, category, aspect, sentiment, unnest(pieces) AS word,
       generate_subscripts(pieces, 1)::INTEGER AS pos,
       unnest(pieces[2:]) AS second_token, unnest(pieces[3:]) AS third_token
FROM token_lists
