-- write_facts
WITH {bus_events},
{order_versions_of_events},
{bill_versions_of_events},
item_months AS (
    SELECT (year(p.placed_at AT TIME ZONE 'UTC') * 100 + month(p.placed_at AT TIME ZONE 'UTC'))::INTEGER AS month
    FROM placements p, unnest(p.items) AS t(i)
)
SELECT 'order_versions' AS fact_table, month, count(*) AS row_count FROM order_versions GROUP BY month
UNION ALL SELECT 'order_item_facts', month, count(*) FROM item_months GROUP BY month
UNION ALL SELECT 'bill_versions', month, count(*) FROM bill_versions GROUP BY month
