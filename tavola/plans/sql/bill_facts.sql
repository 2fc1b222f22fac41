-- bill_facts
WITH {bus_events},
{bill_versions_of_events}
SELECT id, order_id, user_id, restaurant_id, subtotal, tax_amount, discount_amount, total_amount, status,
    payment_method, paid_at, created_at, event_timestamp, event_id, seq, month FROM bill_facts
