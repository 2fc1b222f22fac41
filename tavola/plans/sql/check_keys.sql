-- check_keys
SELECT * FROM (
    SELECT 'dup_restaurant_id' AS check_name, id AS key_value, count(*) AS row_count FROM restaurants GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'dup_category_id', id, count(*) FROM food_categories GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'dup_food_id', id, count(*) FROM foods GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'dup_user_id', id, count(*) FROM users GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'dup_user_email', email, count(*) FROM users GROUP BY email HAVING count(*) > 1
    UNION ALL SELECT 'dup_ticket_id', id, count(*) FROM kitchen_tickets GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'orphan_category_restaurant', restaurant_id, count(*) FROM food_categories
        WHERE restaurant_id NOT IN (SELECT id FROM restaurants WHERE id IS NOT NULL) GROUP BY restaurant_id
    UNION ALL SELECT 'orphan_food_restaurant', restaurant_id, count(*) FROM foods
        WHERE restaurant_id NOT IN (SELECT id FROM restaurants WHERE id IS NOT NULL) GROUP BY restaurant_id
    UNION ALL SELECT 'orphan_food_category', category_id, count(*) FROM foods
        WHERE category_id NOT IN (SELECT id FROM food_categories WHERE id IS NOT NULL) GROUP BY category_id
    UNION ALL SELECT 'orphan_restaurant_owner', owner_id, count(*) FROM restaurants
        WHERE owner_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY owner_id
    UNION ALL SELECT 'orphan_ticket_user', user_id, count(*) FROM kitchen_tickets
        WHERE user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id)
WHERE key_value IS NOT NULL
