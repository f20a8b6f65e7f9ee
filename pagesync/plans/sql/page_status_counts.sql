-- Landed pages per account, entity and HTTP status, with their share.
SELECT account, entity, status, count(*) AS pages,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY account, entity) AS share,
       max(created_at) AS last_created_at
FROM raw_pages
GROUP BY account, entity, status
