-- with: downloads, facts
WITH titles AS MATERIALIZED (
    SELECT store, trim(regexp_replace(lower(nfc_normalize(product_title)), '[ \t\r\n]+', ' ', 'g'), ' ') AS title,
        count(*) AS line_count
    FROM lines
    WHERE title <> ''
    GROUP BY ALL
),
-- DuckDB's levenshtein counts bytes, so each pair is first respelled in a one-byte alphabet of its own.
pairs AS (
    SELECT store, a.title AS title_a, b.title AS title_b, a.line_count AS a_lines, b.line_count AS b_lines,
        array_to_string(list_distinct(string_split(a.title || b.title, '')), '') AS alphabet,
        (SELECT string_agg(chr(n::INT), '' ORDER BY n) FROM range(1, 128) codes(n)) AS bytes
    FROM titles a JOIN titles b USING (store)
    WHERE a.title < b.title AND abs(length(a.title) - length(b.title)) <= 2 AND levenshtein(a.title, b.title) <= 8
)
SELECT store, title_a, title_b,
    levenshtein(translate(title_a, alphabet, bytes), translate(title_b, alphabet, bytes))::INT AS distance,
    a_lines, b_lines
FROM pairs
WHERE distance <= 2
