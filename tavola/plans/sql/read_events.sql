-- read_events
SELECT DISTINCT ON (topic, "partition", "offset") "key", "value", topic, "partition", "offset", "timestamp"
FROM bus_messages WHERE topic IN ('order.events', 'bill.events')
