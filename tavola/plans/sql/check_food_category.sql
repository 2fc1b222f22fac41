-- check_food_category
WITH changes AS (
    SELECT * FROM menu_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ts, seq) = 1
)
SELECT c.change_id,
    CASE WHEN c.category_id IS NULL OR k.id IS NULL THEN 'category_not_found'
         WHEN k.restaurant_id IS DISTINCT FROM c.restaurant_id THEN 'category_other_restaurant' ELSE 'ok' END AS outcome
FROM changes c LEFT JOIN food_categories k ON k.id = c.category_id
WHERE c.entity = 'food' AND c.op IN ('create', 'update')
