-- Line numbers per document ordered by product, quantity and line id.
SELECT line_id, invoice_no, doc_type,
    row_number() OVER (PARTITION BY invoice_no, doc_type
        ORDER BY product_code NULLS FIRST, quantity NULLS FIRST, line_id NULLS FIRST)::INT AS line_number
FROM invoice_lines
