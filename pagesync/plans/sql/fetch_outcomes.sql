-- Per request of the recorded fetch run: attempts, delivered-twice flag and the final attempt.
WITH once AS (
  SELECT DISTINCT ON (request_id, attempt) * FROM page_fetches ORDER BY request_id, attempt
), counts AS (
  SELECT request_id, count(*) AS n_rows, count(DISTINCT attempt) AS attempts
  FROM page_fetches GROUP BY request_id
), final AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) AS rn FROM once
  ) WHERE rn = 1
)
SELECT f.request_id, f.account, f.entity, f.page, CAST(c.attempts AS INTEGER) AS attempts,
       c.n_rows > c.attempts AS duplicated, f.status AS final_status,
       CAST(octet_length(f.body) AS BIGINT) AS final_bytes,
       CASE WHEN f.body IS NULL THEN NULL ELSE TRY(decode(f.body)) IS NOT NULL END AS final_utf8
FROM final f JOIN counts c USING (request_id)
