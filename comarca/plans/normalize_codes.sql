-- Raw customer codes of the four sources, their normalised form and the tables holding them.
WITH raw AS (
    SELECT DISTINCT customer_code AS raw_code, 'invoice_lines' AS source FROM invoice_lines
    UNION SELECT DISTINCT customer_code, 'customer_master' FROM customer_master
    UNION SELECT DISTINCT customer_code, 'route_plan' FROM route_plan
    UNION SELECT DISTINCT customer_code, 'presale_orders' FROM presale_orders
),
g AS (SELECT raw_code, string_agg(DISTINCT source, ',' ORDER BY source) AS sources FROM raw WHERE raw_code IS NOT NULL GROUP BY ALL),
t AS (SELECT raw_code, sources, upper(regexp_replace(trim(raw_code), '\.0$', '')) AS c FROM g)
SELECT raw_code, CASE WHEN c = '' OR c IN ('NAN', 'NONE', 'NULL', 'N/A', '#N/A') THEN NULL ELSE c END AS code, sources
FROM t
