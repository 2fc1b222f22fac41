-- orders_by_status
WITH {bus_events},
{order_versions_of_events}
SELECT status, count(*) AS "count" FROM latest_orders GROUP BY status
