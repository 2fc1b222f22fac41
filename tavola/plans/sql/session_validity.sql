-- session_validity
WITH log AS (SELECT DISTINCT ON (seq) * FROM auth_log),
logins AS (SELECT token, ts, seq, user_id FROM log WHERE kind = 'login' AND token IS NOT NULL),
logouts AS (SELECT token, ts FROM log WHERE kind = 'logout' AND token IS NOT NULL),
sessions AS (
    SELECT l.token, l.ts AS start_ts, l.user_id, o.ts AS logout_ts
    FROM logins l ASOF LEFT JOIN logouts o ON l.token = o.token AND o.ts >= l.ts
),
requests AS (SELECT seq, token, ts FROM log WHERE kind = 'request'),
matched AS (
    SELECT r.seq, r.token, r.ts, s.start_ts, s.user_id, s.logout_ts
    FROM requests r ASOF LEFT JOIN sessions s ON r.token = s.token AND r.ts >= s.start_ts
)
SELECT seq, token, ts, user_id, reason = 'ok' AS valid, reason FROM (
    SELECT *, CASE
        WHEN start_ts IS NULL THEN 'unknown_token'
        WHEN logout_ts IS NOT NULL AND ts >= logout_ts AND logout_ts <= start_ts + INTERVAL 7200 SECOND THEN 'logged_out'
        WHEN ts >= start_ts + INTERVAL 7200 SECOND THEN 'expired'
        ELSE 'ok' END AS reason
    FROM matched)
