-- Insert-ignore load in file order: the first file's group wins per raw key.
WITH files AS (SELECT source_file, min(loaded_at) AS fl FROM invoice_lines GROUP BY ALL),
g AS (
    SELECT source_file, customer_code, seller_code, product_code, invoice_no, doc_type,
        sum(quantity)::DOUBLE AS quantity, sum(net_value)::DECIMAL(18,2) AS net_value, sum(cost)::DECIMAL(18,2) AS cost,
        arg_min(sale_date, line_id) AS sale_date
    FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT g.*, row_number() OVER (PARTITION BY customer_code, seller_code, product_code, invoice_no, doc_type
                                  ORDER BY f.fl, g.source_file) AS rn
    FROM g JOIN files f USING (source_file)
)
SELECT customer_code, seller_code, product_code, invoice_no, doc_type, sale_date, quantity, net_value, cost, source_file
FROM ranked WHERE rn = 1
