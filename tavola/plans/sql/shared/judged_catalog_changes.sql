changes AS (
    SELECT * FROM menu_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ts, seq) = 1
),
stored AS (
    SELECT 'restaurant' AS entity, id, id AS stored_restaurant FROM restaurants
    UNION ALL SELECT 'category', id, restaurant_id FROM food_categories
    UNION ALL SELECT 'food', id, restaurant_id FROM foods
),
judged_changes AS (
    SELECT c.*,
        CASE
            WHEN NOT ((c.entity = 'restaurant' AND c.op = 'create')
                      OR EXISTS (SELECT 1 FROM restaurants r WHERE r.id = c.restaurant_id AND r.owner_id = c.owner_id))
                THEN 'forbidden'
            WHEN c.op IN ('create', 'update') AND (c.name IS NULL OR c.name = '' OR length(c.name) > 255
                 OR (c.entity = 'restaurant' AND length(c.phone) > 20)
                 OR (c.entity = 'food' AND (c.price IS NULL OR c.price < 0 OR c.category_id IS NULL))) THEN 'invalid'
            WHEN c.op IN ('update', 'delete') AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.entity = c.entity AND s.id = c.id)
                THEN 'not_found'
            WHEN c.op IN ('update', 'delete') AND c.entity IN ('category', 'food')
                 AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.entity = c.entity AND s.id = c.id
                                 AND s.stored_restaurant IS NOT DISTINCT FROM c.restaurant_id) THEN 'wrong_restaurant'
            WHEN c.op = 'create' AND EXISTS (SELECT 1 FROM stored s WHERE s.entity = c.entity AND s.id = c.id) THEN 'exists'
            WHEN c.entity = 'food' AND c.op IN ('create', 'update')
                 AND NOT EXISTS (SELECT 1 FROM food_categories k WHERE k.id = c.category_id) THEN 'category_not_found'
            WHEN c.entity = 'food' AND c.op IN ('create', 'update')
                 AND NOT EXISTS (SELECT 1 FROM food_categories k WHERE k.id = c.category_id
                                 AND k.restaurant_id IS NOT DISTINCT FROM c.restaurant_id) THEN 'category_other_restaurant'
            ELSE 'accepted'
        END AS outcome
    FROM changes c
),
accepted_changes AS (
    SELECT * FROM judged_changes WHERE outcome = 'accepted'
)
