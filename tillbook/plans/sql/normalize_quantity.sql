-- with: downloads, facts
SELECT store, id AS order_id, quantity, gross_quantity AS units FROM docs JOIN ordered USING (doc)
