-- The single newest token-log row of all accounts.
SELECT token_id, account, token, crtd_dt, token IS NOT NULL AS usable
FROM token_log
ORDER BY crtd_dt DESC, token_id DESC
LIMIT 1
