-- Net per category and month against the same month a year earlier.
WITH staging AS {{sales_file_load}},
cur AS (
    SELECT category, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
        sum(CASE doc_type WHEN '0' THEN net_value WHEN '1' THEN -net_value ELSE 0 END)::DECIMAL(18,2) AS net
    FROM staging GROUP BY ALL
)
SELECT c.category, c.year, c.month, c.net, p.net AS prev_net,
    CASE WHEN p.net <> 0 THEN (c.net - p.net)::DOUBLE / p.net::DOUBLE * 100 END AS growth_pct
FROM cur c LEFT JOIN cur p
  ON c.category IS NOT DISTINCT FROM p.category AND p.year = c.year - 1 AND p.month = c.month
