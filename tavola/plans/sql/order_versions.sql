-- order_versions
WITH {bus_events},
{order_versions_of_events}
SELECT event_id, id, user_id, restaurant_id, status, total_amount, delivery_address,
    special_instructions, created_at, updated_at, event_timestamp, seq, month FROM order_versions
