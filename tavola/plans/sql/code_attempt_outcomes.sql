-- code_attempt_outcomes
SELECT seq, email, role, ts,
    CASE WHEN NOT valid THEN 'invalid_email'
         WHEN prev_kind = 'issue' AND ts < prev_ts + INTERVAL 300 SECOND THEN
             CASE WHEN code_hash = prev_hash THEN 'ok' ELSE 'wrong_code' END
         ELSE 'missing_or_expired' END AS outcome,
    CASE WHEN valid AND prev_kind = 'issue' AND ts < prev_ts + INTERVAL 300 SECOND THEN prev_ts END AS issued_at
FROM (
    SELECT *, lag(kind) OVER w AS prev_kind, lag(ts) OVER w AS prev_ts, lag(code_hash) OVER w AS prev_hash
    FROM (SELECT *, coalesce(regexp_full_match(email, '[^@\s]+@[\p{L}\p{Nd}-]+(\.[\p{L}\p{Nd}-]+)*'), false) AS valid
          FROM (SELECT DISTINCT ON (seq) * FROM auth_log) WHERE kind IN ('issue', 'attempt'))
    WINDOW w AS (PARTITION BY valid, email ORDER BY ts, seq))
WHERE kind = 'attempt'
