-- Headline shortage figures for 2024.
WITH f AS (SELECT * FROM {{product_report_load}} WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
s AS {{shortage_report}},
u AS (SELECT coalesce(sum(ordered), 0)::DECIMAL(18,2) AS units_ordered, coalesce(sum(short), 0)::DECIMAL(18,2) AS units_short FROM f),
v AS (SELECT coalesce(sum(short_value), 0)::DECIMAL(18,2) AS value_short FROM s),
t AS (
    SELECT coalesce(min(product_name), product_code) AS label FROM s GROUP BY product_code
    ORDER BY sum(short_value) DESC NULLS LAST, product_code LIMIT 1
)
SELECT units_ordered, units_short, value_short,
    CASE WHEN units_ordered <> 0 THEN (units_ordered - units_short)::DOUBLE / units_ordered::DOUBLE * 100 ELSE 100 END AS service_level,
    CASE WHEN length(t.label) > 30 THEN t.label[:27] || '...' ELSE t.label END AS top_product
FROM u CROSS JOIN v LEFT JOIN t ON true
