-- Distinct keys against total lines per year of sale.
WITH k AS (
    SELECT year(sale_date)::INT AS year, count(*) AS n FROM invoice_lines
    GROUP BY year(sale_date), customer_code, seller_code, product_code, invoice_no, doc_type, line_no
)
SELECT year, sum(n)::BIGINT AS total_rows, count(*) AS distinct_keys, (sum(n) - count(*))::BIGINT AS extra_rows
FROM k GROUP BY ALL
