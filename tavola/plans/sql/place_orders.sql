-- place_orders
WITH {judged_requests}
SELECT order_id, user_id, restaurant_id, 'PLACED' AS status, amount::DECIMAL(10,2) AS total_amount,
    n::INTEGER AS line_count, delivery_address, special_instructions, ts AS created_at, ts AS updated_at
FROM judged WHERE reject_reason IS NULL
