-- billing_consumer
WITH {bus_events},
{order_versions_of_events}
SELECT f.id AS order_id, f.user_id, f.restaurant_id, f.total_amount AS subtotal,
    round(f.total_amount::DECIMAL(20,4) * 0.10, 2)::DECIMAL(10,2) AS tax_amount, 0::DECIMAL(10,2) AS discount_amount,
    (f.total_amount + round(f.total_amount::DECIMAL(20,4) * 0.10, 2))::DECIMAL(10,2) AS total_amount,
    'PENDING' AS status, f.event_timestamp AS generated_at
FROM order_facts f
WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.event_type = 'bill.generated' AND e.order_id = f.id)
  AND f.total_amount + round(f.total_amount::DECIMAL(20,4) * 0.10, 2) <= 99999999.99
