generations AS (
    SELECT * FROM events WHERE event_type = 'bill.generated'
    QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY event_ts, "partition", "offset", topic) = 1
),
bill_facts AS (
    SELECT event_id, bill_id AS id, order_id, user_id, restaurant_id, subtotal, tax_amount, discount_amount, total_amount,
        'PENDING' AS status, '' AS payment_method, NULL::TIMESTAMPTZ AS paid_at, event_ts AS created_at,
        event_ts AS event_timestamp, -1::BIGINT AS seq, "partition",
        (year(event_ts AT TIME ZONE 'UTC') * 100 + month(event_ts AT TIME ZONE 'UTC'))::INTEGER AS month
    FROM generations
),
payments AS (
    SELECT * FROM events WHERE event_type = 'bill.paid'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY topic, "partition", "offset") = 1
),
bill_versions AS (
    SELECT * FROM bill_facts
    UNION ALL
    SELECT p.event_id, b.id, b.order_id, b.user_id, b.restaurant_id, b.subtotal, b.tax_amount, b.discount_amount,
        b.total_amount, 'PAID', p.payment_method, p.paid_at, b.created_at, p.event_ts, p."offset", p."partition", b.month
    FROM payments p JOIN bill_facts b ON b.id = p.bill_id
)
