-- Invoice merge keys (both parts non-NULL) held by two or more target rows.
SELECT id_source, your_name, count(*) AS rows, list_sort(list(invoice_id)) AS invoice_ids
FROM invoice_target
WHERE id_source IS NOT NULL AND your_name IS NOT NULL
GROUP BY id_source, your_name
HAVING count(*) >= 2
