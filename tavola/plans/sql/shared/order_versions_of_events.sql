placements AS (
    SELECT * FROM events WHERE event_type = 'order.placed'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, "partition", "offset", topic) = 1
),
order_facts AS (
    SELECT event_id, order_id AS id, user_id, restaurant_id, 'PENDING' AS status, total_amount,
        coalesce(delivery_address, '') AS delivery_address, coalesce(special_instructions, '') AS special_instructions,
        placed_at AS created_at, placed_at AS updated_at, event_ts AS event_timestamp, -1::BIGINT AS seq,
        "partition", (year(placed_at AT TIME ZONE 'UTC') * 100 + month(placed_at AT TIME ZONE 'UTC'))::INTEGER AS month
    FROM placements
),
updates AS (
    SELECT * FROM events WHERE event_type = 'order.status_updated'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY topic, "partition", "offset") = 1
),
order_versions AS (
    SELECT * FROM order_facts
    UNION ALL
    SELECT u.event_id, f.id, f.user_id, f.restaurant_id, u.new_status, f.total_amount, f.delivery_address,
        f.special_instructions, f.created_at, u.updated_at, u.event_ts, u."offset", u."partition", f.month
    FROM updates u JOIN order_facts f ON f.id = u.order_id
),
latest_orders AS (
    SELECT * FROM order_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (seq = -1), event_timestamp DESC, "partition" DESC, seq DESC) = 1
),
lines AS (
    SELECT p.order_id, p.restaurant_id, i.food_id, i.food_name, i.quantity, i.unit_price, i.subtotal
    FROM placements p, unnest(p.items) AS t(i)
)
