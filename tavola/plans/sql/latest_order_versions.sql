-- latest_order_versions
WITH {bus_events},
{order_versions_of_events}
SELECT id, event_id, user_id, restaurant_id, status, total_amount, created_at, updated_at,
    event_timestamp, seq, month FROM latest_orders
