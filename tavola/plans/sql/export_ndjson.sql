-- export_ndjson
WITH {bus_events},
{order_versions_of_events}
SELECT * FROM (
    SELECT restaurant_id,
        row_number() OVER (PARTITION BY restaurant_id ORDER BY total_quantity DESC, food_id, food_name)::INTEGER AS rank,
        food_id, food_name, total_quantity, total_revenue
    FROM (SELECT restaurant_id, food_id, food_name, sum(quantity)::BIGINT AS total_quantity,
                 sum(subtotal)::DECIMAL(20,2) AS total_revenue
          FROM lines GROUP BY restaurant_id, food_id, food_name))
WHERE rank <= 10
