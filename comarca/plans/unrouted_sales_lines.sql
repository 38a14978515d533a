-- Lines without a routable type or a sale date.
SELECT line_id, source_file, sale_date, trim(doc_type) AS doc_type, invoice_no, net_value
FROM invoice_lines
WHERE NOT (coalesce(trim(doc_type) IN ('0', '1'), false) AND sale_date IS NOT NULL)
