-- dedupe_events
WITH {bus_events}
SELECT event_id, arg_min(event_type, struct_pack(t := topic, p := "partition", o := "offset")) AS event_type,
    arg_min(event_ts, struct_pack(t := topic, p := "partition", o := "offset")) AS event_ts, arg_min(order_id, struct_pack(t := topic, p := "partition", o := "offset")) AS order_id,
    min(struct_pack(t := topic, p := "partition", o := "offset")).t AS topic,
    min(struct_pack(t := topic, p := "partition", o := "offset")).p AS "partition",
    min(struct_pack(t := topic, p := "partition", o := "offset")).o AS "offset", count(*) AS copies
FROM events GROUP BY event_id
