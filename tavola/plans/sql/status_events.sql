-- status_events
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
),
ticket_edges(from_state, to_state) AS (VALUES ('NEW', 'ACCEPTED'), ('ACCEPTED', 'IN_PROGRESS'), ('IN_PROGRESS', 'READY'), ('NEW', 'DELIVERED_TO_SERVICE'), ('ACCEPTED', 'DELIVERED_TO_SERVICE'), ('IN_PROGRESS', 'DELIVERED_TO_SERVICE'), ('READY', 'DELIVERED_TO_SERVICE'), ('DELIVERED_TO_SERVICE', 'DELIVERED_TO_SERVICE')),
ticket_entities AS (SELECT id AS entity, status AS initial_state, order_id FROM kitchen_tickets),
ticket_cmds AS (
    SELECT command_id, ticket_id AS entity, status, ts, seq FROM ticket_commands
    QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY ts, seq) = 1
),
ticket_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY ts, seq, command_id) AS n FROM ticket_cmds
    WHERE entity IN (SELECT entity FROM ticket_entities)
),
ticket_walk AS (
    SELECT e.entity, 0::BIGINT AS n, e.initial_state AS state, NULL::VARCHAR AS command_id, NULL::VARCHAR AS old_status,
        NULL::BOOLEAN AS accepted
    FROM ticket_entities e
    UNION ALL
    SELECT w.entity, c.n, CASE WHEN g.to_state IS NOT NULL THEN c.status ELSE w.state END, c.command_id, w.state,
        g.to_state IS NOT NULL
    FROM ticket_walk w JOIN ticket_numbered c ON c.entity = w.entity AND c.n = w.n + 1
    LEFT JOIN ticket_edges g ON g.from_state = w.state AND g.to_state = c.status
)
SELECT c.command_id, 'order' AS source, c.entity AS order_id, j.restaurant_id, w.old_status,
    w.state AS new_status, c.ts AS updated_at
FROM walk w JOIN cmds c ON c.command_id = w.command_id JOIN judged j ON j.order_id = c.entity
WHERE w.n > 0 AND w.accepted
UNION ALL
SELECT c2.command_id, 'kitchen', k.order_id, k.restaurant_id, tw.old_status, tw.state, c2.ts
FROM ticket_walk tw
JOIN (SELECT command_id, ticket_id, status, ts, seq FROM ticket_commands
      QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY ts, seq) = 1) c2 ON c2.command_id = tw.command_id
JOIN kitchen_tickets k ON k.id = tw.entity
WHERE tw.n > 0 AND tw.accepted
