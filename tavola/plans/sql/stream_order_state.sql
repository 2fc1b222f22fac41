-- stream_order_state
WITH {bus_events},
{order_versions_of_events}
SELECT id, status, updated_at, event_timestamp FROM latest_orders
