-- cancel_bills
WITH {bus_events},
{order_versions_of_events},
{judged_bill_requests}
SELECT order_id, status, payment_method, paid_at, cancelled_at FROM final_state
