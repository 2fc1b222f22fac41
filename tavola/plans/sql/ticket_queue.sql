-- ticket_queue
SELECT row_number() OVER (ORDER BY created_at DESC, id)::INTEGER AS position, id, order_id, restaurant_id, status,
    json_transform(items, '[{"food_id": "VARCHAR", "food_name": "VARCHAR", "quantity": "BIGINT"}]') AS items, created_at
FROM kitchen_tickets
