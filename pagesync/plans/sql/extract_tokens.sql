-- Token extraction audit: first match of the token pattern in the first 4,000 characters.
WITH e AS (
  SELECT response_id, account, status, body,
         nullif(regexp_extract(substring(body, 1, 4000), '"access_token":"([^"]+)"', 1), '') AS token
  FROM token_responses
)
SELECT response_id, account, status, token, CAST(strlen(token) AS INTEGER) AS token_bytes,
       CASE WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN token IS NULL THEN 'no_token'
            WHEN strlen(token) > 800 THEN 'too_long'
            ELSE 'ok' END AS outcome
FROM e
