-- Per file, one row per duplicated key (largest net value, then line id) when under 1 % share.
WITH g AS (
    SELECT source_file, sale_date, customer_code, seller_code, product_code, invoice_no, doc_type, count(*) AS n
    FROM invoice_lines GROUP BY ALL
),
f AS (SELECT source_file, count(*) FILTER (WHERE n > 1) / sum(n) * 100 < 1.0 AS merge FROM g GROUP BY ALL),
ranked AS (
    SELECT l.*, f.merge, row_number() OVER (
        PARTITION BY l.source_file, l.sale_date, l.customer_code, l.seller_code, l.product_code, l.invoice_no, l.doc_type
        ORDER BY l.net_value DESC NULLS LAST, l.line_id DESC) AS rn
    FROM invoice_lines l JOIN f USING (source_file)
)
SELECT line_id, source_file, customer_code, seller_code, product_code, invoice_no, doc_type, sale_date, quantity, net_value, cost
FROM ranked WHERE NOT merge OR rn = 1
