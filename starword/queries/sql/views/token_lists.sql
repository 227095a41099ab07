-- DuckDB lowercases letter by letter, so Unicode's rules for dotted I and final sigma are added.
SELECT *, regexp_extract_all(
           lower(regexp_replace(replace(review, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
           '[^ ",()*]+') AS pieces
FROM reviews
