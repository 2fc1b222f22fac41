-- user_by_id
SELECT k.user_id, u.id IS NOT NULL AS found, u.email, u.role, u.is_active
FROM (SELECT DISTINCT user_id FROM kitchen_tickets) k LEFT JOIN users u ON u.id = k.user_id
