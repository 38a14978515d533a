-- Staging text longer than the staging widths.
WITH widths(column_name, width) AS (VALUES
    ('customer_code', 30), ('customer_name', 100), ('seller_code', 30), ('seller_name', 100), ('product_code', 30),
    ('product_desc', 255), ('invoice_no', 30), ('doc_type', 30), ('unit', 30), ('order_no', 30), ('supplier', 100),
    ('company', 100), ('leader', 100), ('area', 100), ('warehouse_code', 30), ('warehouse_name', 100),
    ('category', 100), ('product_type', 50), ('barcode', 50)),
cells AS (
    SELECT * FROM (SELECT customer_code, customer_name, seller_code, seller_name, product_code, product_desc, invoice_no,
                    doc_type, unit, order_no, supplier, company, leader, area, warehouse_code, warehouse_name,
                    category, product_type, barcode FROM invoice_lines)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT w.column_name, w.width, count(c.v) FILTER (WHERE length(c.v) > w.width) AS over_width,
    coalesce(max(length(c.v)), 0)::INT AS max_length
FROM widths w LEFT JOIN cells c USING (column_name) GROUP BY ALL
