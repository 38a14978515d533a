-- Groups inserted and ignored per file by the insert-ignore load.
WITH files AS (SELECT source_file, min(loaded_at) AS fl FROM invoice_lines GROUP BY ALL),
g AS (
    SELECT DISTINCT source_file, customer_code, seller_code, product_code, invoice_no, doc_type
    FROM invoice_lines WHERE sale_date IS NOT NULL
),
r AS (
    SELECT g.source_file, row_number() OVER (PARTITION BY customer_code, seller_code, product_code, invoice_no, doc_type
                                            ORDER BY f.fl, g.source_file) AS rn
    FROM g JOIN files f USING (source_file)
)
SELECT source_file, count(*) FILTER (WHERE rn = 1) AS inserted, count(*) FILTER (WHERE rn > 1) AS ignored
FROM r GROUP BY ALL
