-- Reclustering changes no row.
SELECT * FROM expense_target
