-- Short lines of 2024 valued at catalog price.
WITH f AS {{product_report_load}},
cat AS (
    SELECT nullif(upper(regexp_replace(trim(product_code), '\.0$', '')), '') AS code,
        arg_min(category, sheet_row) AS category, arg_min(list_price, sheet_row) AS unit_value
    FROM product_master GROUP BY 1 HAVING code IS NOT NULL
)
SELECT f.report_date, f.source_id, f.order_code, f.product_code, f.branch AS zone, f.customer_code, f.customer_name,
    f.product_name, c.category, c.unit_value, f.ordered, f.short, (c.unit_value * f.short)::DECIMAL(18,2) AS short_value
FROM f LEFT JOIN cat c ON c.code = nullif(upper(regexp_replace(trim(f.product_code), '\.0$', '')), '')
WHERE f.report_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND f.short > 0
