-- route_events
WITH {bus_events}
SELECT "partition", "offset", event_id, event_ts, order_id, restaurant_id, old_status, new_status, updated_at
FROM events WHERE event_type = 'order.status_updated'
