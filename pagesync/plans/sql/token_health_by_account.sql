-- Token-log health per account.
WITH newest AS (
  SELECT account, token IS NULL AS blocked
  FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY crtd_dt DESC, token_id DESC) AS rn
        FROM token_log WHERE account IS NOT NULL) WHERE rn = 1
)
SELECT t.account, count(*) AS tokens, count(*) FILTER (WHERE token IS NULL) AS null_tokens,
       max(crtd_dt) AS newest_crtd_dt, max(crtd_dt) FILTER (WHERE token IS NOT NULL) AS last_good_crtd_dt,
       any_value(n.blocked) AS blocked
FROM token_log t JOIN newest n ON t.account = n.account
GROUP BY t.account
