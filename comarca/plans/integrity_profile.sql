-- Integrity profile of the product-report fact.
WITH f AS {{product_report_load}}
SELECT * FROM (
    SELECT count(*) AS total_rows, count(DISTINCT report_date) AS distinct_report_dates,
        count(DISTINCT source_id) AS distinct_sources, count(DISTINCT order_code) AS distinct_orders,
        count(DISTINCT product_code) AS distinct_products,
        count(*) FILTER (WHERE report_date IS NULL) AS null_report_date,
        count(*) FILTER (WHERE source_id IS NULL) AS null_source_id,
        count(*) FILTER (WHERE order_code IS NULL) AS null_order_code,
        count(*) FILTER (WHERE product_code IS NULL) AS null_product_code
    FROM f
) UNPIVOT (value FOR metric IN (COLUMNS(*)))
