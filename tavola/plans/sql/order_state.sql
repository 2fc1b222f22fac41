-- order_state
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
), order_state AS (
    SELECT j.order_id, coalesce(a.last_state, 'PLACED') AS status, coalesce(a.last_ts, j.ts) AS updated_at,
        coalesce(a.accepted_n, 0)::BIGINT AS accepted_commands, coalesce(a.rejected_n, 0)::BIGINT AS rejected_commands
    FROM judged j
    LEFT JOIN (
        SELECT w.entity, arg_max(w.state, w.n) FILTER (WHERE w.accepted) AS last_state,
            arg_max(c.ts, w.n) FILTER (WHERE w.accepted) AS last_ts,
            count(*) FILTER (WHERE w.accepted) AS accepted_n, count(*) FILTER (WHERE NOT w.accepted) AS rejected_n
        FROM walk w JOIN cmds c ON c.command_id = w.command_id
        WHERE w.n > 0 GROUP BY w.entity) a ON a.entity = j.order_id
    WHERE j.reject_reason IS NULL
)
SELECT order_id, status, updated_at, accepted_commands, rejected_commands FROM order_state
