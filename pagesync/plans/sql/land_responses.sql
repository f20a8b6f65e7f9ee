-- New raw-log rows for the recorded responses: one per (request_id, attempt), ids after
-- the stored ones, one new run per (entity, account), bodies decoded as UTF-8 or NULL.
WITH once AS (
  SELECT DISTINCT ON (request_id, attempt) * FROM page_fetches ORDER BY request_id, attempt
), runs AS (
  SELECT entity, account,
         (SELECT coalesce(max(run_id), 0) FROM raw_pages)
           + row_number() OVER (ORDER BY entity, account) AS run_id
  FROM (SELECT DISTINCT entity, account FROM once)
)
SELECT (SELECT coalesce(max(import_id), 0) FROM raw_pages)
         + row_number() OVER (ORDER BY o.fetched_at, o.request_id, o.attempt) AS import_id,
       o.entity, r.run_id, o.account, o.page, o.status,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at, TRY(decode(o.body)) AS response_json
FROM once o JOIN runs r USING (entity, account)
