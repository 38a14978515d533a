-- (shared) first deliveries and re-exports grouped per cleaned key, side by side.
WITH c AS (
    SELECT line_id, source_file, sale_date, quantity, net_value, cost, source_file LIKE '%\_r2.csv' ESCAPE '\' AS src,
        coalesce(upper(regexp_replace(trim(customer_code), '\.0$', '')), '') AS customer_code,
        coalesce(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code,
        coalesce(upper(regexp_replace(trim(product_code), '\.0$', '')), '') AS product_code,
        invoice_no, coalesce(trim(doc_type), '') AS doc_type
    FROM invoice_lines
)
SELECT customer_code, seller_code, product_code, invoice_no, doc_type,
    bool_or(NOT src) AS t_has, bool_or(src) AS s_has,
    sum(quantity) FILTER (WHERE NOT src) AS t_quantity, sum(quantity) FILTER (WHERE src) AS s_quantity,
    sum(net_value) FILTER (WHERE NOT src) AS t_net_value, sum(net_value) FILTER (WHERE src) AS s_net_value,
    sum(cost) FILTER (WHERE NOT src) AS t_cost, sum(cost) FILTER (WHERE src) AS s_cost,
    arg_min({'d': sale_date, 'f': source_file}, line_id) FILTER (WHERE NOT src) AS t_first,
    arg_min({'d': sale_date, 'f': source_file}, line_id) FILTER (WHERE src) AS s_first
FROM c GROUP BY ALL
