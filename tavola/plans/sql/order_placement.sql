-- order_placement
WITH {judged_requests}
SELECT order_id, reject_reason IS NULL AS accepted, reject_reason,
    coalesce(CASE reject_reason WHEN 'food_not_found' THEN unknown_ids WHEN 'duplicate_food' THEN dup_ids
             WHEN 'food_unavailable' THEN unavailable_ids WHEN 'invalid_quantity' THEN bad_qty_ids END, []::VARCHAR[]) AS offending_foods,
    CASE WHEN reject_reason IS NULL THEN amount END::DECIMAL(10,2) AS total_amount,
    CASE WHEN reject_reason IS NULL THEN n END::INTEGER AS line_count
FROM judged
