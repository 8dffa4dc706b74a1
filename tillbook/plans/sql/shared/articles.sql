-- Each SKU with the smallest SKU that shared titles lead to.
articles AS (
    WITH RECURSIVE
    named AS (SELECT DISTINCT store, sku, product_title, variant_title FROM lines WHERE sku <> ''),
    links AS MATERIALIZED (
        SELECT DISTINCT store, a.sku AS reached, b.sku AS further
        FROM named a JOIN named b USING (store, product_title, variant_title)
        WHERE product_title <> ''
    ),
    reach(store, sku, reached) AS (
        SELECT store, sku, sku FROM named
        UNION
        SELECT store, sku, further FROM reach JOIN links USING (store, reached)
    )
    SELECT store, sku, min(reached) AS group_sku, count(*) AS group_size FROM reach GROUP BY ALL
)
