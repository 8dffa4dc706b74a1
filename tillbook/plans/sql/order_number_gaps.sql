WITH numbers AS (
    SELECT DISTINCT store, try_cast(digits AS BIGINT) AS number
    FROM (SELECT store, regexp_extract(name, '[0-9]+$') AS digits FROM order_docs)
    WHERE length(digits) BETWEEN 1 AND 18
)
SELECT store, number + 1 AS first_missing, following - 1 AS last_missing, following - number - 1 AS missing_orders
FROM (SELECT *, lead(number) OVER (PARTITION BY store ORDER BY number) AS following FROM numbers)
WHERE following > number + 1
