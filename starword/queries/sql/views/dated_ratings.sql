SELECT *, DATE '1970-01-01' + TRY_CAST(ts // 86400 AS INTEGER) AS rating_date
FROM usable_ratings
WHERE ts BETWEEN 0 AND 4102444799
