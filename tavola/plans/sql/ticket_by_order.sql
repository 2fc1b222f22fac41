-- ticket_by_order
WITH {bus_events},
{order_versions_of_events}
SELECT f.id AS order_id, coalesce(t.n, 0) > 0 AS found, coalesce(t.n, 0)::BIGINT AS tickets,
    t.first_ticket.id AS ticket_id, t.first_ticket.status AS status
FROM order_facts f LEFT JOIN (
    SELECT order_id, count(*) AS n, arg_min(struct_pack(id := id, status := status), (created_at, id)) AS first_ticket
    FROM kitchen_tickets GROUP BY order_id) t ON t.order_id = f.id
