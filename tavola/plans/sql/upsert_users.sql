-- upsert_users
WITH log AS (SELECT DISTINCT ON (seq) * FROM auth_log),
{judged_logins}
SELECT id, email, role, is_active, last_verified_at, created_at, updated_at FROM accounts
