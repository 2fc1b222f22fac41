-- finalize_bills
WITH {bus_events},
{order_versions_of_events},
{judged_bill_requests}
SELECT r.request_id, r.order_id, r.payment_method,
    CASE WHEN r.payment_method IS NULL OR r.payment_method NOT IN ('cash', 'card', 'upi') THEN 'invalid_method'
         WHEN b.order_id IS NULL THEN 'not_found'
         WHEN EXISTS (SELECT 1 FROM valid_pays e WHERE e.order_id = r.order_id
                      AND (e.ts, e.seq, e.request_id) < (r.ts, r.seq, r.request_id)) THEN 'already_paid'
         ELSE 'accepted' END AS outcome,
    CASE WHEN r.payment_method IN ('cash', 'card', 'upi') AND b.order_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM valid_pays e WHERE e.order_id = r.order_id
                              AND (e.ts, e.seq, e.request_id) < (r.ts, r.seq, r.request_id)) THEN r.ts END AS paid_at
FROM reqs r LEFT JOIN bills b ON b.order_id = r.order_id
WHERE r.action = 'pay'
