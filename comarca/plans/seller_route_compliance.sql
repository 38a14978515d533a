-- Share of each seller's orders taken at customers planned for that weekday.
WITH o AS (
    SELECT DISTINCT order_id, visit_date,
        nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code,
        nullif(upper(regexp_replace(trim(customer_code), '\.0$', '')), '') AS customer_code
    FROM presale_orders WHERE status <> 'ANULADO'
),
plan AS (
    SELECT DISTINCT nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code,
        nullif(upper(regexp_replace(trim(customer_code), '\.0$', '')), '') AS customer_code,
        upper(trim(visit_day)) AS visit_day
    FROM route_plan
)
SELECT o.seller_code, year(o.visit_date)::INT AS year, month(o.visit_date)::INT AS month, count(*) AS orders,
    count(p.visit_day) AS planned_orders, count(p.visit_day) / count(*) * 100 AS compliance
FROM o LEFT JOIN plan p ON p.seller_code = o.seller_code AND p.customer_code = o.customer_code
    AND p.visit_day = ['LUNES','MARTES','MIERCOLES','JUEVES','VIERNES','SABADO','DOMINGO'][isodow(o.visit_date)]
GROUP BY ALL
