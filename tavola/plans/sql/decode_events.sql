-- decode_events
WITH {bus_events}
SELECT topic, "partition", "offset", event_id, event_type, event_ts, order_id FROM events
