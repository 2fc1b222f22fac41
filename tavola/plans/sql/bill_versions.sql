-- bill_versions
WITH {bus_events},
{bill_versions_of_events}
SELECT event_id, id, order_id, total_amount, status, payment_method, paid_at, created_at, event_timestamp,
    seq, month FROM bill_versions
