-- Recency of every route customer as of 2025-06-30.
WITH staging AS {{sales_file_load}},
customers AS (
    SELECT DISTINCT nullif(upper(regexp_replace(trim(customer_code), '\.0$', '')), '') AS customer_code
    FROM route_plan
),
bought AS (
    SELECT customer_code, max(sale_date) AS last_purchase,
        count(DISTINCT date_trunc('month', sale_date)) FILTER (WHERE sale_date >= DATE '2024-07-01') AS active_months
    FROM staging WHERE doc_type = '0' AND sale_date <= DATE '2025-06-30' GROUP BY ALL
)
SELECT c.customer_code, b.last_purchase, (DATE '2025-06-30' - b.last_purchase)::INT AS days_since,
    coalesce(b.active_months, 0)::INT AS active_months
FROM customers c LEFT JOIN bought b USING (customer_code)
WHERE c.customer_code IS NOT NULL
