-- apply_ticket_transitions
WITH RECURSIVE edges(from_state, to_state) AS (VALUES ('NEW', 'ACCEPTED'), ('ACCEPTED', 'IN_PROGRESS'), ('IN_PROGRESS', 'READY'), ('NEW', 'DELIVERED_TO_SERVICE'), ('ACCEPTED', 'DELIVERED_TO_SERVICE'), ('IN_PROGRESS', 'DELIVERED_TO_SERVICE'), ('READY', 'DELIVERED_TO_SERVICE'), ('DELIVERED_TO_SERVICE', 'DELIVERED_TO_SERVICE')),
tickets AS (SELECT id AS entity, status AS initial_state, order_id FROM kitchen_tickets),
{ticket_steps}
SELECT c.command_id, c.entity AS ticket_id, t.order_id,
    c.status AS requested_status, w.old_status,
    CASE WHEN c.status IS NULL OR c.status NOT IN ('NEW', 'ACCEPTED', 'IN_PROGRESS', 'READY', 'DELIVERED_TO_SERVICE') THEN 'invalid_status'
         WHEN t.entity IS NULL THEN 'not_found' WHEN w.accepted THEN 'accepted' ELSE 'invalid_transition' END AS outcome,
    CASE WHEN t.entity IS NOT NULL THEN w.state END AS new_state, c.ts
FROM cmds c LEFT JOIN tickets t ON t.entity = c.entity LEFT JOIN walk w ON w.command_id = c.command_id
