-- Daily net sales per seller and product for 2024.
SELECT sale_date,
    coalesce(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code,
    coalesce(upper(regexp_replace(trim(product_code), '\.0$', '')), '') AS product_code,
    sum(CASE WHEN trim(doc_type) = '0' THEN 1 ELSE -1 END * coalesce(quantity, 0))::DOUBLE AS units,
    sum(CASE WHEN trim(doc_type) = '0' THEN 1 ELSE -1 END * coalesce(net_value, 0))::DECIMAL(18,2) AS net,
    sum(CASE WHEN trim(doc_type) = '0' THEN 1 ELSE -1 END * coalesce(cost, 0))::DECIMAL(18,2) AS cost,
    count(*) AS lines
FROM invoice_lines
WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND trim(doc_type) IN ('0', '1')
GROUP BY ALL
