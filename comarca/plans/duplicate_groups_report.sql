-- Ten most repeated staging keys with repetitions, amount and line ids.
SELECT sale_date, customer_code, seller_code, product_code, invoice_no, doc_type,
    count(*) AS repetitions, sum(coalesce(net_value, 0))::DECIMAL(18,2) AS amount,
    string_agg(line_id::VARCHAR, ',' ORDER BY line_id) AS line_ids
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
ORDER BY repetitions DESC, sale_date NULLS FIRST, customer_code NULLS FIRST, seller_code NULLS FIRST,
    product_code NULLS FIRST, invoice_no NULLS FIRST, doc_type NULLS FIRST
LIMIT 10
