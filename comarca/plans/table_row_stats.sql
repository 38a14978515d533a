-- Row counts of the routed tables per year and kind, and the staging count.
WITH routed AS {{sales_year_type_routing}},
t AS (SELECT year, destination, count(*) AS row_count FROM routed GROUP BY ALL)
SELECT 'table' AS level, year, destination, row_count FROM t
UNION ALL SELECT 'kind', NULL::INT, destination, sum(row_count)::BIGINT FROM t GROUP BY destination
UNION ALL SELECT 'staging', NULL::INT, NULL::VARCHAR, count(*) FROM invoice_lines
