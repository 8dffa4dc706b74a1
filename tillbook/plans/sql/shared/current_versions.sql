-- The documents under study: each living order's newest version.
docs AS (SELECT * FROM versions WHERE is_current)
