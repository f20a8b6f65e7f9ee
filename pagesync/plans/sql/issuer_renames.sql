-- Invoice ids stored under two or more distinct issuer names.
SELECT id_source, list_sort(list(DISTINCT your_name)) AS names, count(*) AS rows
FROM invoice_target
WHERE id_source IS NOT NULL AND your_name IS NOT NULL
GROUP BY id_source
HAVING count(DISTINCT your_name) >= 2
