cmds AS (
    SELECT command_id, ticket_id AS entity, status, ts, seq FROM ticket_commands
    QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY ts, seq) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY ts, seq, command_id) AS n FROM cmds
    WHERE entity IN (SELECT entity FROM tickets)
),
walk AS (
    SELECT e.entity, 0::BIGINT AS n, e.initial_state AS state, NULL::VARCHAR AS command_id, NULL::VARCHAR AS old_status,
        NULL::BOOLEAN AS accepted
    FROM tickets e
    UNION ALL
    SELECT w.entity, c.n, CASE WHEN g.to_state IS NOT NULL THEN c.status ELSE w.state END, c.command_id, w.state,
        g.to_state IS NOT NULL
    FROM walk w JOIN numbered c ON c.entity = w.entity AND c.n = w.n + 1
    LEFT JOIN edges g ON g.from_state = w.state AND g.to_state = c.status
)
