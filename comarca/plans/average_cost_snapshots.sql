-- Perpetual weighted-average cost by a recursive walk over each key's movement days.
WITH RECURSIVE days AS (
    SELECT CAST(posted_at AS DATE) AS day, warehouse_id, product_code,
        sum(CASE WHEN move_class = 200 THEN coalesce(quantity, 0) ELSE 0 END)::DOUBLE AS uc,
        sum(CASE WHEN move_class = 200 THEN coalesce(unit_price, 0) * coalesce(quantity, 0) ELSE 0 END)::DOUBLE AS pq,
        sum(CASE WHEN move_class <> 200 THEN coalesce(quantity, 0) ELSE 0 END)::DOUBLE AS m,
        sum(CASE WHEN move_class IN (600, 602) THEN coalesce(quantity, 0) ELSE 0 END)::DOUBLE AS sold,
        sum(CASE WHEN move_class IN (601, 603) THEN coalesce(quantity, 0) ELSE 0 END)::DOUBLE AS returned,
        sum(CASE WHEN move_class NOT IN (200, 600, 601, 602, 603) THEN coalesce(quantity, 0) ELSE 0 END)::DOUBLE AS other
    FROM stock_moves GROUP BY ALL
),
entries AS (
    SELECT s.warehouse_id, s.product_code, min(s.posted_at) AS first_at FROM stock_moves s JOIN move_classes c USING (move_class)
    WHERE c.kind = 'E' AND s.move_class NOT IN (601, 603) GROUP BY ALL
),
first_price AS (
    SELECT e.warehouse_id, e.product_code, e.first_at, min(coalesce(s.unit_price, 0)) AS price
    FROM entries e JOIN stock_moves s
      ON s.warehouse_id = e.warehouse_id AND s.product_code = e.product_code AND s.posted_at = e.first_at
    JOIN move_classes c ON c.move_class = s.move_class AND c.kind = 'E' AND s.move_class NOT IN (601, 603)
    GROUP BY ALL
),
inp AS (
    SELECT d.*, CASE WHEN d.uc <> 0 THEN d.pq / d.uc ELSE 0 END AS cc,
        CASE WHEN CAST(f.first_at AS DATE) <= d.day THEN f.price ELSE 0 END AS p0,
        row_number() OVER (PARTITION BY d.warehouse_id, d.product_code ORDER BY d.day) AS rn
    FROM days d LEFT JOIN first_price f USING (warehouse_id, product_code)
),
walk AS (
    SELECT warehouse_id, product_code, rn, day, p0 AS cost0, 0.0::DOUBLE AS units0, uc, cc, m, sold, returned, other,
        uc + m AS units_final,
        CASE WHEN uc + m > 0 THEN (p0 * 0.0 + cc * uc + p0 * m) / (uc + m) ELSE 0 END AS cost_final
    FROM inp WHERE rn = 1
    UNION ALL
    SELECT i.warehouse_id, i.product_code, i.rn, i.day, x.cost0, x.units0, i.uc, i.cc, i.m, i.sold, i.returned, i.other,
        x.units0 + i.uc + i.m,
        CASE WHEN x.units0 + i.uc + i.m > 0
             THEN (x.cost0 * x.units0 + i.cc * i.uc + x.cost0 * i.m) / (x.units0 + i.uc + i.m) ELSE 0 END
    FROM walk w
    JOIN inp i ON i.warehouse_id = w.warehouse_id AND i.product_code = w.product_code AND i.rn = w.rn + 1
    CROSS JOIN LATERAL (SELECT CASE WHEN w.cost_final <> 0 THEN w.cost_final ELSE i.p0 END AS cost0,
                               w.units_final AS units0) x
)
SELECT day, warehouse_id, product_code, cost0 AS cost_initial, units0 AS units_initial, cc AS purchase_cost,
    uc AS purchase_units, m AS movement_units, cost_final, units_final, sold AS sold_units,
    returned AS returned_units, other AS other_units
FROM walk
