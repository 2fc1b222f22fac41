bills AS (
    SELECT id AS order_id, user_id, restaurant_id, event_timestamp AS generated_at,
        (total_amount + round(total_amount::DECIMAL(20,4) * 0.10, 2))::DECIMAL(10,2) AS total_amount
    FROM order_facts
    WHERE total_amount + round(total_amount::DECIMAL(20,4) * 0.10, 2) <= 99999999.99
),
reqs AS (
    SELECT * FROM bill_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, seq) = 1
),
valid_pays AS (
    SELECT r.* FROM reqs r JOIN bills b ON b.order_id = r.order_id
    WHERE r.action = 'pay' AND r.payment_method IN ('cash', 'card', 'upi')
),
cancels AS (
    SELECT r.* FROM reqs r JOIN bills b ON b.order_id = r.order_id WHERE r.action = 'cancel'
),
accepted_pays AS (
    SELECT p.* FROM valid_pays p
    WHERE NOT EXISTS (
        SELECT 1 FROM valid_pays e
        WHERE e.order_id = p.order_id AND (e.ts, e.seq, e.request_id) < (p.ts, p.seq, p.request_id)
          AND NOT EXISTS (SELECT 1 FROM cancels c WHERE c.order_id = p.order_id
                          AND (c.ts, c.seq, c.request_id) > (e.ts, e.seq, e.request_id)
                          AND (c.ts, c.seq, c.request_id) < (p.ts, p.seq, p.request_id)))
),
final_state AS (
    SELECT b.order_id,
        CASE WHEN lc.k IS NOT NULL AND (lp.k IS NULL OR lc.k > lp.k) THEN 'CANCELLED'
             WHEN lp.k IS NOT NULL THEN 'PAID' ELSE 'PENDING' END AS status,
        lp.payment_method, lp.ts AS paid_at, lc.ts AS cancelled_at
    FROM bills b
    LEFT JOIN (SELECT order_id, max((ts, seq, request_id)) AS k, arg_max(payment_method, (ts, seq, request_id)) AS payment_method,
                      arg_max(ts, (ts, seq, request_id)) AS ts FROM accepted_pays GROUP BY order_id) lp ON lp.order_id = b.order_id
    LEFT JOIN (SELECT order_id, max((ts, seq, request_id)) AS k, arg_max(ts, (ts, seq, request_id)) AS ts
               FROM cancels GROUP BY order_id) lc ON lc.order_id = b.order_id
)
