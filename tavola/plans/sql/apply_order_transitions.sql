-- apply_order_transitions
WITH RECURSIVE {judged_requests},
edges(from_state, to_state) AS (VALUES ('PLACED', 'ACCEPTED'), ('ACCEPTED', 'IN_PROGRESS'), ('IN_PROGRESS', 'READY'), ('READY', 'COMPLETED'), ('PLACED', 'CANCELLED'), ('ACCEPTED', 'CANCELLED'), ('IN_PROGRESS', 'CANCELLED'), ('READY', 'CANCELLED')),
placed_orders AS (SELECT order_id AS entity, 'PLACED' AS initial_state FROM judged WHERE reject_reason IS NULL),
{order_steps},
walk AS (
    SELECT e.entity, 0::BIGINT AS n, e.initial_state AS state, NULL::VARCHAR AS command_id, NULL::VARCHAR AS old_status,
        NULL::BOOLEAN AS accepted
    FROM placed_orders e
    UNION ALL
    SELECT w.entity, c.n, CASE WHEN g.to_state IS NOT NULL THEN c.status ELSE w.state END, c.command_id, w.state,
        g.to_state IS NOT NULL
    FROM walk w JOIN numbered c ON c.entity = w.entity AND c.n = w.n + 1
    LEFT JOIN edges g ON g.from_state = w.state AND g.to_state = c.status
)
SELECT c.command_id, c.entity AS order_id,
    c.status AS requested_status, w.old_status,
    CASE WHEN w.command_id IS NULL THEN 'not_found' WHEN w.accepted THEN 'accepted' ELSE 'invalid_transition' END AS outcome,
    CASE WHEN w.command_id IS NOT NULL THEN w.state END AS new_state, c.ts
FROM cmds c LEFT JOIN walk w ON w.command_id = c.command_id
