attempts AS (
    SELECT seq, email, role, ts,
        CASE WHEN NOT valid THEN 'invalid_email'
             WHEN prev_kind = 'issue' AND ts < prev_ts + INTERVAL 300 SECOND THEN
                 CASE WHEN code_hash = prev_hash THEN 'ok' ELSE 'wrong_code' END
             ELSE 'missing_or_expired' END AS outcome
    FROM (
        SELECT *, lag(kind) OVER w AS prev_kind, lag(ts) OVER w AS prev_ts, lag(code_hash) OVER w AS prev_hash
        FROM (SELECT *, coalesce(regexp_full_match(email, '[^@\s]+@[\p{L}\p{Nd}-]+(\.[\p{L}\p{Nd}-]+)*'), false) AS valid
              FROM log WHERE kind IN ('issue', 'attempt'))
        WINDOW w AS (PARTITION BY valid, email ORDER BY ts, seq))
    WHERE kind = 'attempt'
),
per_email AS (
    SELECT email, arg_min(role, (ts, seq)) AS first_role, min(ts) AS first_ts, max(ts) AS last_ts
    FROM attempts WHERE outcome = 'ok' GROUP BY email
),
accounts AS (
    SELECT u.id, u.email, u.role, u.is_active,
        CASE WHEN p.email IS NOT NULL THEN greatest(u.last_verified_at, p.last_ts) ELSE u.last_verified_at END AS last_verified_at,
        u.created_at,
        CASE WHEN p.email IS NOT NULL THEN greatest(u.last_verified_at, p.last_ts) ELSE u.updated_at END AS updated_at
    FROM users u LEFT JOIN per_email p ON p.email = u.email
    UNION ALL
    SELECT concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12)),
        p.email, p.first_role, true, p.last_ts, p.first_ts, p.last_ts
    FROM (SELECT *, md5(concat_ws(chr(1), 'user', coalesce(email, chr(0)))) AS h FROM per_email) p
    WHERE p.email NOT IN (SELECT email FROM users WHERE email IS NOT NULL)
)
