-- The 2024 extract as pipe-delimited lines with a header (profile 1).
WITH e AS {{sales_report_extract}},
f AS (
    SELECT list_transform([
            line_id::VARCHAR, strftime(sale_date, '%Y-%m-%d'), doc_type, invoice_no, customer_code, customer_name,
            seller_code, zone_code::VARCHAR, product_code, product_desc, supplier, category,
            round_even(quantity::DECIMAL(38,6), 2)::DECIMAL(38,2)::VARCHAR,
            round_even(net_value::DECIMAL(38,6), 2)::DECIMAL(38,2)::VARCHAR,
            round_even(cost::DECIMAL(38,6), 2)::DECIMAL(38,2)::VARCHAR],
        lambda v: coalesce(CASE WHEN contains(v, '|') OR contains(v, '"') OR contains(v, chr(10)) OR contains(v, chr(13))
                                THEN '"' || replace(v, '"', '""') || '"' ELSE v END, '')) AS fields
    FROM e
)
SELECT 'line_id|sale_date|doc_type|invoice_no|customer_code|customer_name|seller_code|zone_code|product_code|product_desc|supplier|category|quantity|net_value|cost' AS line,
    true AS is_header
UNION ALL
SELECT array_to_string(fields, '|'), false FROM f
