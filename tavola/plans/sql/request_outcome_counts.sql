-- request_outcome_counts
WITH {judged_requests}
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS requests,
    sum(CASE WHEN reject_reason IS NULL THEN amount END)::DECIMAL(20,2) AS amount
FROM judged GROUP BY 1
