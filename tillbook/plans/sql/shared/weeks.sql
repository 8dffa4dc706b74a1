-- The 72 Mondays of the standard period.
weeks AS (SELECT [DATE '2024-12-30' + 7 * n::INT FOR n IN range(72)] AS mondays)
