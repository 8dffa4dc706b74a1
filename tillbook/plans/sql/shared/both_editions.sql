-- The documents under study: the downloads, with E before the store's name, and the current versions, with L.
docs AS MATERIALIZED (
    SELECT * REPLACE (-doc AS doc, 'E' || store AS store) FROM versions WHERE origin = 'download'
    UNION ALL SELECT * REPLACE ('L' || store AS store) FROM versions WHERE is_current
)
