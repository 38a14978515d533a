-- Ordered / billed / short fact: the last row per key in (report_date, source_file, row_no) order.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY report_date, source_id, order_code, product_code
                                 ORDER BY source_file DESC, row_no DESC) AS rn
    FROM {{_product_fact_rows}}
)
SELECT report_date, source_id, order_code, product_code, product_name, customer_code, customer_name,
    advisor_code, advisor_name, advisor_contact, billed, ordered, short, cost_value, sale_value,
    source_name, branch, source_file
FROM r WHERE rn = 1
