-- Customer-by-month net sales of 2024.
WITH r AS (
    SELECT nullif(upper(regexp_replace(trim(customer_code), '\.0$', '')), '') AS customer_code, month(sale_date) AS m,
        CASE WHEN trim(doc_type) = '0' THEN coalesce(net_value, 0) ELSE -coalesce(net_value, 0) END AS v
    FROM invoice_lines WHERE year(sale_date) = 2024 AND trim(doc_type) IN ('0', '1')
)
SELECT customer_code,
    coalesce(sum(v) FILTER (WHERE m = 1), 0)::DECIMAL(18,2) AS m01, coalesce(sum(v) FILTER (WHERE m = 2), 0)::DECIMAL(18,2) AS m02,
    coalesce(sum(v) FILTER (WHERE m = 3), 0)::DECIMAL(18,2) AS m03, coalesce(sum(v) FILTER (WHERE m = 4), 0)::DECIMAL(18,2) AS m04,
    coalesce(sum(v) FILTER (WHERE m = 5), 0)::DECIMAL(18,2) AS m05, coalesce(sum(v) FILTER (WHERE m = 6), 0)::DECIMAL(18,2) AS m06,
    coalesce(sum(v) FILTER (WHERE m = 7), 0)::DECIMAL(18,2) AS m07, coalesce(sum(v) FILTER (WHERE m = 8), 0)::DECIMAL(18,2) AS m08,
    coalesce(sum(v) FILTER (WHERE m = 9), 0)::DECIMAL(18,2) AS m09, coalesce(sum(v) FILTER (WHERE m = 10), 0)::DECIMAL(18,2) AS m10,
    coalesce(sum(v) FILTER (WHERE m = 11), 0)::DECIMAL(18,2) AS m11, coalesce(sum(v) FILTER (WHERE m = 12), 0)::DECIMAL(18,2) AS m12,
    sum(v)::DECIMAL(18,2) AS total
FROM r WHERE customer_code IS NOT NULL GROUP BY ALL
