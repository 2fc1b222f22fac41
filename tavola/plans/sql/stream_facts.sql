-- stream_facts
WITH {bus_events},
{order_versions_of_events}
SELECT event_id, id, status, total_amount, created_at, updated_at, event_timestamp, seq, month FROM order_versions
