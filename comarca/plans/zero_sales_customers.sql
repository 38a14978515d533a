-- Agency 1 route customers with no net 2024 purchase of category GALLETAS.
WITH route AS (
    SELECT nullif(upper(regexp_replace(trim(customer_code), '\.0$', '')), '') AS customer_code,
        arg_min({'n': customer_name, 's': seller_code}, sheet_row) AS r
    FROM route_plan WHERE agency_code = 1 GROUP BY 1 HAVING customer_code IS NOT NULL
),
buyers AS (
    SELECT nullif(upper(regexp_replace(trim(customer_code), '\.0$', '')), '') AS customer_code,
        sum(CASE trim(doc_type) WHEN '0' THEN coalesce(net_value, 0) WHEN '1' THEN -coalesce(net_value, 0) ELSE 0 END) AS net
    FROM invoice_lines
    WHERE upper(trim(category)) = 'GALLETAS' AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY 1
)
SELECT customer_code, r.n AS customer_name, r.s AS seller_code FROM route
WHERE customer_code NOT IN (SELECT customer_code FROM buyers WHERE net > 0 AND customer_code IS NOT NULL)
