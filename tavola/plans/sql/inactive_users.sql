-- inactive_users
SELECT id, email, last_verified_at FROM users
WHERE is_active AND last_verified_at < TIMESTAMPTZ '2026-03-30 00:00:00+00' - INTERVAL 2 HOUR
