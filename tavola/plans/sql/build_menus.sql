-- build_menus
WITH food_lists AS (
    SELECT category_id, list(struct_pack(food_id := id, name := name, description := description, price := price)
                             ORDER BY name COLLATE "C", id) AS foods
    FROM foods WHERE is_available GROUP BY category_id
),
cat_lists AS (
    SELECT c.restaurant_id, list(struct_pack(category_id := c.id, name := c.name, display_order := c.display_order,
                                             foods := coalesce(f.foods, [])) ORDER BY c.display_order, c.created_at, c.id) AS categories
    FROM food_categories c LEFT JOIN food_lists f ON f.category_id = c.id
    WHERE c.is_active GROUP BY c.restaurant_id
)
SELECT r.id AS restaurant_id, r.name, r.is_active, coalesce(l.categories, []) AS categories
FROM restaurants r LEFT JOIN cat_lists l ON l.restaurant_id = r.id
