-- catalog_service
WITH {judged_catalog_changes}
SELECT change_id, entity, op, outcome FROM judged_changes
