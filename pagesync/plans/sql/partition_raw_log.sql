-- Repartitioning the raw log changes no row.
SELECT * FROM raw_pages
