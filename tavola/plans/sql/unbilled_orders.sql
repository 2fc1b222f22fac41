-- unbilled_orders
WITH {bus_events},
{order_versions_of_events}
SELECT f.id AS order_id, f.restaurant_id, f.total_amount, f.created_at AS placed_at,
    EXISTS (SELECT 1 FROM events e WHERE e.event_type = 'bill.paid' AND e.order_id = f.id) AS has_payment
FROM order_facts f
WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.event_type = 'bill.generated' AND e.order_id = f.id)
