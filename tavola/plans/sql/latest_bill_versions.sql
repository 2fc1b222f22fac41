-- latest_bill_versions
WITH {bus_events},
{bill_versions_of_events}
SELECT id, event_id, order_id, total_amount, status, payment_method, paid_at, event_timestamp, seq, month
FROM bill_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (seq = -1), event_timestamp DESC, "partition" DESC, seq DESC) = 1
