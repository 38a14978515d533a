-- Lines after each non-empty re-export replaced its calendar month.
WITH files AS (SELECT source_file, min(loaded_at) AS fl FROM invoice_lines GROUP BY ALL),
src AS (
    SELECT l.*, make_date(regexp_extract(source_file, '(\d{4})_(\d{2})_r2\.csv$', 1)::INT,
                          regexp_extract(source_file, '(\d{4})_(\d{2})_r2\.csv$', 2)::INT, 1) AS w
    FROM invoice_lines l WHERE source_file LIKE '%\_r2.csv' ESCAPE '\'
),
src_in AS (SELECT * FROM src WHERE date_trunc('month', sale_date) = w),
winners AS (
    SELECT w, arg_max(source_file, (fl, source_file)) AS source_file
    FROM (SELECT DISTINCT s.w, s.source_file, f.fl FROM src_in s JOIN files f USING (source_file)) GROUP BY w
)
SELECT line_id, source_file, sale_date, customer_code, product_code, invoice_no, doc_type, quantity, net_value, cost
FROM invoice_lines
WHERE source_file NOT LIKE '%\_r2.csv' ESCAPE '\'
  AND (sale_date IS NULL OR date_trunc('month', sale_date) NOT IN (SELECT w FROM winners))
UNION ALL
SELECT line_id, source_file, sale_date, customer_code, product_code, invoice_no, doc_type, quantity, net_value, cost
FROM src_in WHERE source_file IN (SELECT source_file FROM winners)
