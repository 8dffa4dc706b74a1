-- The documents under study: every version from either origin.
docs AS (SELECT * FROM versions)
