WITH names AS (SELECT DISTINCT sector_name AS catalogue_name FROM series_catalog),
used AS (SELECT sector_name, count(*) AS n_funds FROM funds WHERE sector_name IS NOT NULL GROUP BY 1)
SELECT u.sector_name, n.catalogue_name, u.n_funds
FROM used u LEFT JOIN names n ON lower(n.catalogue_name) = lower(u.sector_name)
WHERE u.sector_name NOT IN (SELECT catalogue_name FROM names WHERE catalogue_name IS NOT NULL)
