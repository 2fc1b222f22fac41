-- restaurant_bills
WITH {bus_events},
{order_versions_of_events},
{judged_bill_requests}
SELECT b.restaurant_id,
    row_number() OVER (PARTITION BY b.restaurant_id ORDER BY b.generated_at DESC, b.order_id)::INTEGER AS position,
    b.order_id, s.status, b.total_amount, b.generated_at
FROM bills b JOIN final_state s ON s.order_id = b.order_id
