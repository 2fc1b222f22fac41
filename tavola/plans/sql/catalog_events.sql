-- catalog_events
WITH {judged_catalog_changes}
SELECT change_id,
    CASE entity || '.' || op
        WHEN 'restaurant.create' THEN 'restaurant.created' WHEN 'restaurant.update' THEN 'restaurant.updated'
        WHEN 'category.create' THEN 'menu.category_created' WHEN 'category.update' THEN 'menu.category_updated'
        WHEN 'category.delete' THEN 'menu.category_deleted' WHEN 'food.create' THEN 'menu.food_created'
        WHEN 'food.update' THEN 'menu.food_updated' WHEN 'food.delete' THEN 'menu.food_deleted' END AS event_type,
    restaurant_id,
    CASE WHEN entity = 'restaurant' AND op = 'create' THEN owner_id END AS owner_id,
    CASE WHEN entity = 'category' THEN id WHEN entity = 'food' AND op <> 'delete' THEN category_id END AS category_id,
    CASE WHEN entity = 'food' THEN id END AS food_id,
    CASE WHEN op <> 'delete' THEN name END AS name,
    CASE WHEN entity = 'food' AND op <> 'delete' THEN price END AS price,
    ts AS "timestamp"
FROM accepted_changes
WHERE NOT (entity = 'restaurant' AND op = 'delete')
