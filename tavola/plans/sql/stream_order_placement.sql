-- stream_order_placement
WITH {judged_requests}
SELECT order_id, reject_reason IS NULL AS accepted, reject_reason,
    CASE WHEN reject_reason IS NULL THEN amount END::DECIMAL(10,2) AS total_amount FROM judged
