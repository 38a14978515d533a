-- Opening and closing balance per key and movement day.
WITH d AS (
    SELECT CAST(posted_at AS DATE) AS day, warehouse_id, product_code, sum(coalesce(quantity, 0))::DOUBLE AS units
    FROM stock_moves GROUP BY ALL
)
SELECT day, warehouse_id, product_code,
    coalesce(sum(units) OVER (PARTITION BY warehouse_id, product_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening,
    sum(units) OVER (PARTITION BY warehouse_id, product_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing
FROM d
