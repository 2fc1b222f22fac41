-- stream_dedupe_events
WITH {bus_events}
SELECT event_id, arg_min(event_type, struct_pack(t := topic, p := "partition", o := "offset")) AS event_type,
    arg_min(event_ts, struct_pack(t := topic, p := "partition", o := "offset")) AS event_ts,
    arg_min(order_id, struct_pack(t := topic, p := "partition", o := "offset")) AS order_id
FROM events GROUP BY event_id
