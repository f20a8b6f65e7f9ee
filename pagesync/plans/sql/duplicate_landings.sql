-- Pages of a run landed more than once, and whether all copies carry the same body.
SELECT run_id, page, min(entity) AS entity, min(account) AS account,
       list_sort(list(import_id)) AS import_ids,
       (count(response_json) = 0
        OR (count(response_json) = count(*) AND min(response_json) = max(response_json))) AS same_body
FROM raw_pages
GROUP BY run_id, page
HAVING count(*) >= 2
