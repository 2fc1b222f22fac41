-- top_foods
WITH {bus_events},
{order_versions_of_events}
SELECT row_number() OVER (ORDER BY total_quantity DESC, food_id, food_name)::INTEGER AS rank, *
FROM (SELECT food_id, food_name, sum(quantity)::BIGINT AS total_quantity, sum(subtotal)::DECIMAL(20,2) AS total_revenue
      FROM lines GROUP BY food_id, food_name)
ORDER BY total_quantity DESC, food_id, food_name LIMIT 10
