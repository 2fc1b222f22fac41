-- compute_bills
WITH {bus_events},
{order_versions_of_events}
SELECT order_id,
    CASE WHEN NOT overflow THEN subtotal END::DECIMAL(10,2) AS subtotal,
    CASE WHEN NOT overflow THEN tax END::DECIMAL(10,2) AS tax_amount,
    CASE WHEN NOT overflow THEN 0 END::DECIMAL(10,2) AS discount_amount,
    CASE WHEN NOT overflow THEN subtotal + tax END::DECIMAL(10,2) AS total_amount,
    overflow
FROM (SELECT id AS order_id, total_amount::DECIMAL(20,2) AS subtotal, round(total_amount::DECIMAL(20,4) * 0.10, 2) AS tax,
             total_amount::DECIMAL(20,2) + round(total_amount::DECIMAL(20,4) * 0.10, 2) > 99999999.99 AS overflow
      FROM order_facts)
