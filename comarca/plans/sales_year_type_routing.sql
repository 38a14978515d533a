-- Lines routed into yearly invoice (fact) and return (dev) tables.
WITH c AS (
    SELECT line_id, sale_date, quantity, net_value, cost, line_no, invoice_no,
        coalesce(upper(regexp_replace(trim(customer_code), '\.0$', '')), '') AS customer_code,
        coalesce(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code,
        coalesce(upper(regexp_replace(trim(product_code), '\.0$', '')), '') AS product_code,
        trim(doc_type) AS doc_type
    FROM invoice_lines
),
r AS (
    SELECT *, year(sale_date)::INT AS year, CASE doc_type WHEN '0' THEN 'fact' WHEN '1' THEN 'dev' END AS destination
    FROM c WHERE doc_type IN ('0', '1') AND sale_date IS NOT NULL
)
SELECT year, destination, customer_code, seller_code, product_code, invoice_no, doc_type, line_no,
    arg_min(sale_date, line_id) AS sale_date,
    arg_max({'q': quantity}, line_id).q AS quantity,
    arg_max({'n': net_value}, line_id).n AS net_value,
    arg_max({'c': cost}, line_id).c AS cost,
    min(line_id) AS first_line_id
FROM r GROUP BY ALL
