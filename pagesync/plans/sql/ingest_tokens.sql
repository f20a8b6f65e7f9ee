-- The token log with one new row per reply whose token fits 800 bytes, ids in arrival order.
WITH e AS (
  SELECT response_id, account, received_at,
         nullif(regexp_extract(substring(body, 1, 4000), '"access_token":"([^"]+)"', 1), '') AS token
  FROM token_responses
), k AS (
  SELECT * FROM e WHERE token IS NULL OR strlen(token) <= 800
)
SELECT token_id, account, token, used_flg, crtd_dt, crtd_by FROM token_log
UNION ALL
SELECT (SELECT coalesce(max(token_id), 0) FROM token_log)
         + row_number() OVER (ORDER BY received_at, response_id) AS token_id,
       account, token, CAST(NULL AS VARCHAR) AS used_flg,
       TIMESTAMP '2026-07-01 00:00:00' AS crtd_dt, 'svc_token_refresh' AS crtd_by
FROM k
