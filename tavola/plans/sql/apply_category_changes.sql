-- apply_category_changes
WITH {judged_catalog_changes},
agg AS (
    SELECT id, count(*) FILTER (WHERE op IN ('create', 'update')) AS edits, arg_max(struct_pack(name := name, description := description, display_order := display_order), (ts, seq, change_id)) FILTER (WHERE op IN ('create', 'update')) AS new_payload,
        bool_or(op = 'delete') AS deleted, max(ts) AS last_ts,
        arg_min(struct_pack(ts := ts, restaurant_id := restaurant_id, owner_id := owner_id), (ts, seq, change_id))
            FILTER (WHERE op = 'create') AS created
    FROM accepted_changes WHERE entity = 'category' GROUP BY id
)
SELECT coalesce(t.id, a.id) AS id, CASE WHEN t.id IS NOT NULL THEN t.restaurant_id ELSE a.created.restaurant_id END AS restaurant_id, CASE WHEN a.edits > 0 THEN a.new_payload.name ELSE t.name END AS name, CASE WHEN a.edits > 0 THEN a.new_payload.description ELSE t.description END AS description, CASE WHEN a.edits > 0 THEN coalesce(a.new_payload.display_order, 0) ELSE t.display_order END AS display_order, CASE WHEN t.id IS NOT NULL THEN t.is_active AND NOT coalesce(a.deleted, false) ELSE NOT coalesce(a.deleted, false) END AS is_active, CASE WHEN t.id IS NOT NULL THEN t.created_at ELSE a.created.ts END AS created_at, coalesce(a.last_ts, t.updated_at) AS updated_at
FROM food_categories t FULL OUTER JOIN agg a ON a.id = t.id
WHERE t.id IS NOT NULL OR a.created IS NOT NULL
