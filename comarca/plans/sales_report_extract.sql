-- Sales extract for 2024 (no supplier or zone restriction).
WITH zones AS (
    SELECT nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS zs, min(zone_code) AS zone_code
    FROM seller_master GROUP BY 1 HAVING zs IS NOT NULL
)
SELECT l.line_id, l.sale_date, trim(l.doc_type) AS doc_type, l.invoice_no, l.customer_code, l.customer_name, l.seller_code,
    z.zone_code, l.product_code, l.product_desc, l.supplier, l.category, l.quantity, l.net_value, l.cost
FROM invoice_lines l LEFT JOIN zones z ON z.zs = nullif(upper(regexp_replace(trim(l.seller_code), '\.0$', '')), '')
WHERE l.sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND trim(l.doc_type) IN ('0', '1')
