-- analytics_ingest
WITH {bus_events},
{order_versions_of_events},
{bill_versions_of_events},
item_months AS (
    SELECT (year(p.placed_at AT TIME ZONE 'UTC') * 100 + month(p.placed_at AT TIME ZONE 'UTC'))::INTEGER AS month
    FROM placements p, unnest(p.items) AS t(i)
)
SELECT 'order_versions' AS output_table, count(*) AS row_count FROM order_versions
UNION ALL SELECT 'order_item_facts', count(*) FROM item_months
UNION ALL SELECT 'bill_versions', count(*) FROM bill_versions
UNION ALL SELECT 'dead_letters', count(*) FROM classified WHERE outcome NOT IN ('valid', 'ignored')
