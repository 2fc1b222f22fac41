-- order_placed_events
WITH {judged_requests}
SELECT j.order_id, j.order_id AS "key", 'order.events' AS topic,
    json_object(
        'event_id', concat_ws('-', substr(md5(concat_ws(chr(1), 'order.placed', j.order_id)), 1, 8), substr(md5(concat_ws(chr(1), 'order.placed', j.order_id)), 9, 4), substr(md5(concat_ws(chr(1), 'order.placed', j.order_id)), 13, 4), substr(md5(concat_ws(chr(1), 'order.placed', j.order_id)), 17, 4), substr(md5(concat_ws(chr(1), 'order.placed', j.order_id)), 21, 12)),
        'event_type', 'order.placed',
        'timestamp', strftime(j.ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
        'data', json_object(
            'order_id', j.order_id, 'user_id', j.user_id, 'restaurant_id', j.restaurant_id,
            'total_amount', j.amount::DECIMAL(10,2)::VARCHAR,
            'items', coalesce((SELECT to_json(list(json_object(
                        'food_id', p.food_id, 'food_name', p.name, 'food_description', p.description,
                        'quantity', p.quantity, 'unit_price', p.price::VARCHAR,
                        'subtotal', (p.price * p.quantity)::DECIMAL(10,2)::VARCHAR) ORDER BY p.pos))
                      FROM priced p WHERE p.order_id = j.order_id), '[]'::JSON),
            'delivery_address', j.delivery_address, 'special_instructions', j.special_instructions,
            'placed_at', strftime(j.ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')))::VARCHAR AS "value"
FROM judged j WHERE j.reject_reason IS NULL
