-- price_order_lines
WITH {judged_requests}
SELECT p.order_id, p.pos::INTEGER AS line_no, p.food_id, p.name AS food_name, p.description AS food_description,
    p.quantity, p.price AS unit_price, (p.price * p.quantity)::DECIMAL(10,2) AS subtotal, j.ts AS created_at
FROM priced p JOIN judged j ON j.order_id = p.order_id AND j.reject_reason IS NULL
