-- Staging totals for 2024 in all and per document type.
WITH w AS (SELECT *, trim(doc_type) AS t FROM invoice_lines WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
s AS (SELECT 'all' AS scope UNION ALL SELECT '0' UNION ALL SELECT '1')
SELECT s.scope, count(w.line_id) AS rows, coalesce(sum(coalesce(w.net_value, 0)), 0)::DECIMAL(18,2) AS net,
    min(w.sale_date) AS first_date, max(w.sale_date) AS last_date
FROM s LEFT JOIN w ON s.scope = 'all' OR w.t = s.scope GROUP BY s.scope
