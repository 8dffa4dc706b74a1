-- with: downloads, facts, articles
SELECT * FROM articles
