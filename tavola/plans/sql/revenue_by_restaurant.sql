-- revenue_by_restaurant
WITH {bus_events},
{order_versions_of_events}
SELECT restaurant_id, sum(total_amount)::DECIMAL(20,2) AS total_revenue, count(*) AS total_orders,
    round(sum(total_amount)::DECIMAL(38,10) / count(*), 6)::DECIMAL(14,6) AS average_order_value
FROM latest_orders
WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'
GROUP BY restaurant_id
