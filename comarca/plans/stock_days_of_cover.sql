-- Days of cover as of 2025-06-30 at the last 30 days' sales pace.
WITH a AS (
    SELECT warehouse_id, product_code, sum(coalesce(quantity, 0))::DOUBLE AS units,
        -coalesce(sum(quantity) FILTER (WHERE move_class IN (600, 602)
            AND CAST(posted_at AS DATE) >= DATE '2025-06-30' - INTERVAL 29 DAY), 0)::DOUBLE / 30 AS daily_sales
    FROM stock_moves WHERE CAST(posted_at AS DATE) <= DATE '2025-06-30' GROUP BY ALL
)
SELECT warehouse_id, product_code, units, daily_sales,
    CASE WHEN units <= 0 THEN 0.0 WHEN daily_sales > 0 THEN units / daily_sales END AS days_of_cover
FROM a
