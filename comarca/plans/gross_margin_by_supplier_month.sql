-- Net sales, cost and margin per supplier and month over the replayed staging table.
WITH staging AS {{sales_file_load}},
agg AS (
    SELECT supplier, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
        sum(CASE doc_type WHEN '0' THEN net_value WHEN '1' THEN -net_value ELSE 0 END)::DECIMAL(18,2) AS net,
        sum(CASE doc_type WHEN '0' THEN cost WHEN '1' THEN -cost ELSE 0 END)::DECIMAL(18,2) AS cost
    FROM staging GROUP BY ALL
)
SELECT supplier, year, month, net, cost, (net - cost)::DECIMAL(18,2) AS margin,
    CASE WHEN net <> 0 THEN (net - cost)::DOUBLE / net::DOUBLE * 100 END AS margin_pct
FROM agg
