-- payment_service
WITH {bus_events},
{order_versions_of_events},
{judged_bill_requests}
SELECT r.request_id, r.order_id, r.action,
    CASE WHEN r.action = 'pay' THEN
            CASE WHEN r.payment_method IS NULL OR r.payment_method NOT IN ('cash', 'card', 'upi') THEN 'invalid_method'
                 WHEN b.order_id IS NULL THEN 'not_found'
                 WHEN EXISTS (SELECT 1 FROM valid_pays e WHERE e.order_id = r.order_id
                              AND (e.ts, e.seq, e.request_id) < (r.ts, r.seq, r.request_id)) THEN 'already_paid'
                 ELSE 'accepted' END
         WHEN r.action = 'cancel' THEN CASE WHEN b.order_id IS NULL THEN 'not_found' ELSE 'accepted' END
         ELSE 'invalid_action' END AS outcome
FROM reqs r LEFT JOIN bills b ON b.order_id = r.order_id
