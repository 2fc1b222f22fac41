-- bill_events
WITH {bus_events},
{order_versions_of_events},
{judged_bill_requests}
SELECT 'bill.generated' AS event_type, f.id AS order_id,
    concat_ws('-', substr(md5(concat_ws(chr(1), 'bill', f.id)), 1, 8), substr(md5(concat_ws(chr(1), 'bill', f.id)), 9, 4), substr(md5(concat_ws(chr(1), 'bill', f.id)), 13, 4), substr(md5(concat_ws(chr(1), 'bill', f.id)), 17, 4), substr(md5(concat_ws(chr(1), 'bill', f.id)), 21, 12)) AS bill_id, f.restaurant_id, f.user_id,
    f.total_amount AS subtotal, round(f.total_amount::DECIMAL(20,4) * 0.10, 2)::DECIMAL(10,2) AS tax_amount,
    0::DECIMAL(10,2) AS discount_amount,
    (f.total_amount + round(f.total_amount::DECIMAL(20,4) * 0.10, 2))::DECIMAL(10,2) AS total_amount,
    NULL::VARCHAR AS payment_method, NULL::TIMESTAMPTZ AS paid_at
FROM order_facts f
WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.event_type = 'bill.generated' AND e.order_id = f.id)
  AND f.total_amount + round(f.total_amount::DECIMAL(20,4) * 0.10, 2) <= 99999999.99
UNION ALL
SELECT 'bill.paid', r.order_id,
    coalesce(g.bill_id, concat_ws('-', substr(md5(concat_ws(chr(1), 'bill', r.order_id)), 1, 8), substr(md5(concat_ws(chr(1), 'bill', r.order_id)), 9, 4), substr(md5(concat_ws(chr(1), 'bill', r.order_id)), 13, 4), substr(md5(concat_ws(chr(1), 'bill', r.order_id)), 17, 4), substr(md5(concat_ws(chr(1), 'bill', r.order_id)), 21, 12))), b.restaurant_id, b.user_id,
    NULL, NULL, NULL, b.total_amount, r.payment_method, r.ts
FROM valid_pays r JOIN bills b ON b.order_id = r.order_id
LEFT JOIN (SELECT order_id, arg_min(bill_id, (event_ts, "partition", "offset", topic)) AS bill_id
           FROM events WHERE event_type = 'bill.generated' GROUP BY order_id) g ON g.order_id = r.order_id
WHERE NOT EXISTS (SELECT 1 FROM valid_pays e WHERE e.order_id = r.order_id
                  AND (e.ts, e.seq, e.request_id) < (r.ts, r.seq, r.request_id))
