-- Re-exports replace whole rows of the keys they carry.
SELECT customer_code, seller_code, product_code, invoice_no, doc_type,
    CASE WHEN s_has THEN s_first.d ELSE t_first.d END AS sale_date,
    (CASE WHEN s_has THEN s_quantity ELSE t_quantity END)::DOUBLE AS quantity,
    (CASE WHEN s_has THEN s_net_value ELSE t_net_value END)::DECIMAL(18,2) AS net_value,
    (CASE WHEN s_has THEN s_cost ELSE t_cost END)::DECIMAL(18,2) AS cost,
    CASE WHEN s_has THEN s_first.f ELSE t_first.f END AS source_file
FROM {{_resend_sides}}
