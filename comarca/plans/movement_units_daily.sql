-- Daily signed units per warehouse and product by movement group.
SELECT CAST(posted_at AS DATE) AS day, warehouse_id, product_code,
    coalesce(sum(quantity) FILTER (WHERE move_class IN (600, 602)), 0)::DOUBLE AS sold,
    coalesce(sum(quantity) FILTER (WHERE move_class IN (601, 603)), 0)::DOUBLE AS returned,
    coalesce(sum(quantity) FILTER (WHERE move_class NOT IN (200, 600, 601, 602, 603)), 0)::DOUBLE AS other,
    coalesce(sum(quantity) FILTER (WHERE move_class <> 200), 0)::DOUBLE AS non_purchase
FROM stock_moves GROUP BY ALL
