-- Each account's newest token-log row (greatest crtd_dt, then greatest token_id).
SELECT account, token_id, token, crtd_dt, token IS NOT NULL AS usable
FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY crtd_dt DESC, token_id DESC) AS rn
  FROM token_log WHERE account IS NOT NULL
) WHERE rn = 1
