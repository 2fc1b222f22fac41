-- login_service
WITH log AS (SELECT DISTINCT ON (seq) * FROM auth_log),
{judged_logins}
SELECT a.seq, a.email,
    CASE WHEN a.outcome = 'ok' AND NOT coalesce(c.is_active, false) THEN 'forbidden' ELSE a.outcome END AS outcome,
    CASE WHEN a.outcome = 'ok' THEN c.id END AS user_id
FROM attempts a LEFT JOIN accounts c ON c.email = a.email
