-- check_ownership
WITH changes AS (
    SELECT * FROM menu_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ts, seq) = 1
)
SELECT c.change_id,
    CASE WHEN (c.entity = 'restaurant' AND c.op = 'create')
              OR EXISTS (SELECT 1 FROM restaurants r WHERE r.id = c.restaurant_id AND r.owner_id = c.owner_id)
         THEN 'ok' ELSE 'forbidden' END AS outcome
FROM changes c
