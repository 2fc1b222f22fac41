-- placement_consistency
WITH {bus_events},
{order_versions_of_events}
SELECT f.id AS order_id, coalesce(l.line_count, 0)::BIGINT AS line_count,
    coalesce(l.lines_total, 0)::DECIMAL(20,2) AS lines_total,
    f.total_amount = coalesce(l.lines_total, 0) AS total_matches, coalesce(l.lines_ok, true) AS lines_match,
    CASE WHEN b.order_id IS NULL THEN NULL
         ELSE coalesce(b.subtotal = f.total_amount AND b.tax_amount = round(b.subtotal::DECIMAL(20,4) * 0.10, 2)
                       AND b.discount_amount = 0 AND b.total_amount = b.subtotal + b.tax_amount - b.discount_amount, false) END
        AS bill_matches
FROM order_facts f
LEFT JOIN (SELECT order_id, count(*) AS line_count, sum(subtotal) AS lines_total,
                  bool_and(subtotal = unit_price * quantity) AS lines_ok
           FROM lines GROUP BY order_id) l ON l.order_id = f.id
LEFT JOIN (SELECT * FROM events WHERE event_type = 'bill.generated'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, "partition", "offset", topic) = 1) b
    ON b.order_id = f.id
