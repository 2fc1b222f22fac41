-- create_tickets
WITH {bus_events},
{order_versions_of_events}
SELECT p.order_id, p.restaurant_id, p.user_id, 'NEW' AS status,
    list_transform(p.items, lambda i: struct_pack(food_id := i.food_id, food_name := i.food_name, quantity := i.quantity)) AS items,
    p.special_instructions, p.event_ts AS created_at
FROM placements p
WHERE p.order_id NOT IN (SELECT order_id FROM kitchen_tickets WHERE order_id IS NOT NULL)
