-- check_rows
WITH changes AS (
    SELECT * FROM menu_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ts, seq) = 1
)
SELECT change_id, entity, op, violations FROM (
    SELECT change_id, entity, op, list_sort(list_filter([
        CASE WHEN name IS NULL OR name = '' THEN 'name_missing' END,
        CASE WHEN length(name) > 255 THEN 'name_too_long' END,
        CASE WHEN entity = 'restaurant' AND length(phone) > 20 THEN 'phone_too_long' END,
        CASE WHEN entity = 'food' AND price IS NULL THEN 'price_missing' END,
        CASE WHEN entity = 'food' AND price < 0 THEN 'price_negative' END,
        CASE WHEN entity = 'food' AND category_id IS NULL THEN 'category_missing' END], lambda x: x IS NOT NULL)) AS violations
    FROM changes WHERE op IN ('create', 'update'))
WHERE len(violations) > 0
