-- ready_notifications
WITH RECURSIVE edges(from_state, to_state) AS (VALUES ('NEW', 'ACCEPTED'), ('ACCEPTED', 'IN_PROGRESS'), ('IN_PROGRESS', 'READY'), ('NEW', 'DELIVERED_TO_SERVICE'), ('ACCEPTED', 'DELIVERED_TO_SERVICE'), ('IN_PROGRESS', 'DELIVERED_TO_SERVICE'), ('READY', 'DELIVERED_TO_SERVICE'), ('DELIVERED_TO_SERVICE', 'DELIVERED_TO_SERVICE')),
tickets AS (SELECT id AS entity, status AS initial_state, order_id FROM kitchen_tickets),
{ticket_steps}
SELECT c.command_id, u.email AS recipient, t.order_id, 'Restaurant' AS restaurant_name, c.ts AS ready_at
FROM walk w JOIN cmds c ON c.command_id = w.command_id JOIN tickets t ON t.entity = w.entity
JOIN kitchen_tickets k ON k.id = t.entity JOIN users u ON u.id = k.user_id
WHERE w.n > 0 AND w.accepted AND w.state = 'READY'
