-- top_foods_for_restaurant
WITH {bus_events},
{order_versions_of_events}
SELECT rank, food_id, food_name, total_quantity, total_revenue FROM (
    SELECT row_number() OVER (ORDER BY total_quantity DESC, food_id, food_name)::INTEGER AS rank, *
    FROM (SELECT food_id, food_name, sum(quantity)::BIGINT AS total_quantity, sum(subtotal)::DECIMAL(20,2) AS total_revenue
          FROM lines
          WHERE restaurant_id = (SELECT restaurant_id FROM order_facts GROUP BY restaurant_id
                                 ORDER BY count(*) DESC, restaurant_id LIMIT 1)
          GROUP BY food_id, food_name))
WHERE rank <= 10
