-- Backup of the key migration: every numbered row that is not the highest id of its key.
WITH n AS (
    SELECT *, row_number() OVER (ORDER BY report_date, source_file, row_no) AS id FROM {{_product_fact_rows}}
),
m AS (SELECT *, max(id) OVER (PARTITION BY report_date, source_id, order_code, product_code) AS keep_id FROM n)
SELECT id, report_date, source_id, order_code, product_code, customer_code, billed, ordered, short, sale_value, source_file
FROM m WHERE id <> keep_id
