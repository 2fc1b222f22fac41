-- revenue_summary
WITH {bus_events},
{order_versions_of_events}
SELECT coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS total_revenue, count(*) AS total_orders,
    CASE WHEN count(*) = 0 THEN 0 ELSE round(sum(total_amount)::DECIMAL(38,10) / count(*), 6) END::DECIMAL(14,6) AS average_order_value
FROM latest_orders
