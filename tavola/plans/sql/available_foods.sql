-- available_foods
SELECT group_kind, group_id,
    row_number() OVER (PARTITION BY group_kind, group_id ORDER BY name COLLATE "C", id)::INTEGER AS position,
    id AS food_id, name, price
FROM (SELECT 'category' AS group_kind, category_id AS group_id, * FROM foods WHERE is_available
      UNION ALL SELECT 'restaurant', restaurant_id, * FROM foods WHERE is_available)
