-- Page requests with the account's newest token as a bearer header, or 'token_missing'.
WITH a AS (
  SELECT account FROM (SELECT DISTINCT account FROM api_accounts)
), req AS (
  SELECT account, entity, page,
         'https://books.ledgerly.test/api/v3/accounts/' || account || '/' || entity || '.json?page=' || page AS url
  FROM a, (VALUES ('invoices'), ('expenses')) e(entity), (VALUES (1), (2), (3)) p(page)
), newest AS (
  SELECT account, token
  FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY crtd_dt DESC, token_id DESC) AS rn
        FROM token_log WHERE account IS NOT NULL) WHERE rn = 1
)
SELECT r.account, r.entity, r.page, r.url,
       CASE WHEN n.token IS NOT NULL THEN 'Bearer ' || n.token END AS authorization,
       CASE WHEN n.token IS NULL THEN 'token_missing' END AS error
FROM req r LEFT JOIN newest n ON r.account = n.account
