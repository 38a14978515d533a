-- Resumed snapshots for (2024-12-31, 2025-06-30] equal the full computation's rows.
SELECT day, warehouse_id, product_code, cost_initial, units_initial, cost_final, units_final
FROM {{average_cost_snapshots}}
WHERE day > DATE '2024-12-31' AND day <= DATE '2025-06-30'
