-- Headline presale figures for 2024.
WITH b AS (SELECT * FROM {{_presale_board}} WHERE visit_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
a AS (
    SELECT coalesce(sum(orders), 0)::BIGINT AS total_orders, coalesce(sum(served), 0)::BIGINT AS customers_served,
        coalesce(sum(new_customers), 0)::BIGINT AS new_customers, coalesce(sum(value_total), 0)::DECIMAL(18,2) AS value_total,
        avg(avg_visit_seconds) AS m
    FROM b
)
SELECT total_orders, customers_served, new_customers, value_total,
    CASE WHEN total_orders > 0 THEN value_total::DOUBLE / total_orders ELSE 0 END::DOUBLE AS value_per_order,
    CASE WHEN m IS NULL THEN '00:00' ELSE printf('%02d:%02d', floor(m)::BIGINT // 60, floor(m)::BIGINT % 60) END AS mean_visit
FROM a
