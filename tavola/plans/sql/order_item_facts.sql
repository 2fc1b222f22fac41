-- order_item_facts
WITH {bus_events},
{order_versions_of_events}
SELECT concat_ws('-', substr(md5(concat_ws(chr(1), 'order_item', p.order_id, (t.pos - 1)::VARCHAR)), 1, 8), substr(md5(concat_ws(chr(1), 'order_item', p.order_id, (t.pos - 1)::VARCHAR)), 9, 4), substr(md5(concat_ws(chr(1), 'order_item', p.order_id, (t.pos - 1)::VARCHAR)), 13, 4), substr(md5(concat_ws(chr(1), 'order_item', p.order_id, (t.pos - 1)::VARCHAR)), 17, 4), substr(md5(concat_ws(chr(1), 'order_item', p.order_id, (t.pos - 1)::VARCHAR)), 21, 12)) AS id,
    p.order_id, t.pos::INTEGER AS line_no, t.i.food_id, t.i.food_name, coalesce(t.i.food_description, '') AS food_description,
    t.i.quantity, t.i.unit_price, t.i.subtotal, p.placed_at AS created_at, p.event_ts AS event_timestamp,
    (year(p.placed_at AT TIME ZONE 'UTC') * 100 + month(p.placed_at AT TIME ZONE 'UTC'))::INTEGER AS month
FROM placements p, unnest(p.items) WITH ORDINALITY AS t(i, pos)
