-- One request per account, entity and page 1..3, ordinal = 0-based account rank * 3 + page.
WITH a AS (
  SELECT account, row_number() OVER (ORDER BY account) - 1 AS r FROM (SELECT DISTINCT account FROM api_accounts)
)
SELECT account, entity, page,
       'https://books.ledgerly.test/api/v3/accounts/' || account || '/' || entity || '.json?page=' || page AS url,
       CAST(r * 3 + page AS BIGINT) AS ordinal
FROM a, (VALUES ('invoices'), ('expenses')) e(entity), (VALUES (1), (2), (3)) p(page)
