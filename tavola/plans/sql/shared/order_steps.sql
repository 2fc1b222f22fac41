cmds AS (
    SELECT command_id, order_id AS entity, status, ts, seq FROM order_commands
    QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY ts, seq) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY ts, seq, command_id) AS n FROM cmds
    WHERE entity IN (SELECT entity FROM placed_orders)
)
