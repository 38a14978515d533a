-- Stored rows win; re-exported keys are added only when unseen.
SELECT customer_code, seller_code, product_code, invoice_no, doc_type,
    CASE WHEN t_has THEN t_first.d ELSE s_first.d END AS sale_date,
    (CASE WHEN t_has THEN t_quantity ELSE s_quantity END)::DOUBLE AS quantity,
    (CASE WHEN t_has THEN t_net_value ELSE s_net_value END)::DECIMAL(18,2) AS net_value,
    (CASE WHEN t_has THEN t_cost ELSE s_cost END)::DECIMAL(18,2) AS cost,
    CASE WHEN t_has THEN t_first.f ELSE s_first.f END AS source_file
FROM {{_resend_sides}}
