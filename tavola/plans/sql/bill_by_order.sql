-- bill_by_order
WITH {bus_events},
{order_versions_of_events},
{judged_bill_requests}
SELECT k.order_id, s.order_id IS NOT NULL AS found, s.status, s.payment_method, b.total_amount, s.paid_at
FROM (SELECT DISTINCT order_id FROM bill_requests) k
LEFT JOIN final_state s ON s.order_id = k.order_id LEFT JOIN bills b ON b.order_id = k.order_id
