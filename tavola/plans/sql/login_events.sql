-- login_events
WITH log AS (SELECT DISTINCT ON (seq) * FROM auth_log),
{judged_logins}
SELECT a.seq, c.id AS user_id, a.email, c.role, a.ts
FROM attempts a JOIN accounts c ON c.email = a.email
WHERE a.outcome = 'ok' AND c.is_active
