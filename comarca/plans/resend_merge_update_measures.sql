-- Matched keys take quantity, net value and cost from the re-export; other columns stay.
SELECT customer_code, seller_code, product_code, invoice_no, doc_type,
    CASE WHEN t_has THEN t_first.d ELSE s_first.d END AS sale_date,
    (CASE WHEN s_has THEN s_quantity ELSE t_quantity END)::DOUBLE AS quantity,
    (CASE WHEN s_has THEN s_net_value ELSE t_net_value END)::DECIMAL(18,2) AS net_value,
    (CASE WHEN s_has THEN s_cost ELSE t_cost END)::DECIMAL(18,2) AS cost,
    CASE WHEN t_has THEN t_first.f ELSE s_first.f END AS source_file
FROM {{_resend_sides}}
