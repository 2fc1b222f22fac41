requests AS (
    SELECT * FROM order_requests
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) = 1
),
req_lines AS (
    SELECT r.order_id, t.pos, t.item.food_id AS food_id, t.item.quantity AS quantity
    FROM requests r, unnest(r.items) WITH ORDINALITY AS t(item, pos)
),
priced AS (
    SELECT l.*, f.id IS NOT NULL AS found, f.name, f.description, f.price, f.is_available
    FROM req_lines l LEFT JOIN foods f ON f.id = l.food_id
),
per_order AS (
    SELECT order_id, count(*) AS n,
        bool_or(food_id IS NULL OR NOT found) AS any_unknown,
        list_sort(list_distinct(list(food_id) FILTER (WHERE food_id IS NOT NULL AND NOT found))) AS unknown_ids,
        bool_or(found AND NOT is_available) AS any_unavailable,
        list_sort(list_distinct(list(food_id) FILTER (WHERE found AND NOT is_available))) AS unavailable_ids,
        bool_or(quantity IS NULL OR quantity < 1 OR quantity > 100) AS any_bad_qty,
        list_sort(list_distinct(list(food_id) FILTER (WHERE (quantity IS NULL OR quantity < 1 OR quantity > 100) AND food_id IS NOT NULL))) AS bad_qty_ids,
        sum(price * quantity) AS amount
    FROM priced GROUP BY order_id
),
dups AS (
    SELECT order_id, list_sort(list(food_id)) AS dup_ids FROM (
        SELECT order_id, food_id FROM req_lines WHERE food_id IS NOT NULL GROUP BY order_id, food_id HAVING count(*) > 1)
    GROUP BY order_id
),
judged AS (
    SELECT r.*, p.n, p.amount,
        CASE WHEN r.items IS NULL OR len(r.items) = 0 THEN 'empty_order'
             WHEN p.any_unknown THEN 'food_not_found'
             WHEN d.order_id IS NOT NULL THEN 'duplicate_food'
             WHEN p.any_unavailable THEN 'food_unavailable'
             WHEN p.any_bad_qty THEN 'invalid_quantity'
             WHEN p.amount > 99999999.99 THEN 'amount_overflow' END AS reject_reason,
        p.unknown_ids, d.dup_ids, p.unavailable_ids, p.bad_qty_ids
    FROM requests r LEFT JOIN per_order p ON p.order_id = r.order_id LEFT JOIN dups d ON d.order_id = r.order_id
)
