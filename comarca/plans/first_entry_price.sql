-- Earliest entry movement per warehouse and product up to 2025-06-30 and its price.
WITH entries AS (
    SELECT s.* FROM stock_moves s JOIN move_classes c USING (move_class)
    WHERE c.kind = 'E' AND s.move_class NOT IN (601, 603) AND CAST(s.posted_at AS DATE) <= DATE '2025-06-30'
),
firsts AS (SELECT warehouse_id, product_code, min(posted_at) AS first_posted_at FROM entries GROUP BY ALL)
SELECT f.warehouse_id, f.product_code, f.first_posted_at, min(coalesce(e.unit_price, 0))::DOUBLE AS price
FROM firsts f JOIN entries e
  ON e.warehouse_id = f.warehouse_id AND e.product_code = f.product_code AND e.posted_at = f.first_posted_at
GROUP BY ALL
