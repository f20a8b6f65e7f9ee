-- Expense ids held by two or more target rows, with how many are soft-deleted.
SELECT id_source, count(*) AS rows, list_sort(list(expense_id)) AS expense_ids,
       count(*) FILTER (WHERE del_flg = 'Y') AS flagged
FROM expense_target
WHERE id_source IS NOT NULL
GROUP BY id_source
HAVING count(*) >= 2
