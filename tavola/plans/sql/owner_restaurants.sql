-- owner_restaurants
SELECT owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY created_at DESC, id)::INTEGER AS position,
    id, name, is_active, created_at FROM restaurants
