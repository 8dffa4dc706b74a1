-- with: pages
SELECT store, count(*) AS pages, count(*) FILTER (NOT is_sound) AS corrupt_pages,
    (SELECT count(*) FROM docs WHERE docs.store = checked_pages.store) AS documents
FROM checked_pages
GROUP BY store
