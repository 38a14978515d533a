-- Monthly invoices against returns over the routed tables.
WITH routed AS {{sales_year_type_routing}}
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
    count(*) FILTER (WHERE destination = 'fact') AS invoice_rows,
    coalesce(sum(net_value) FILTER (WHERE destination = 'fact'), 0)::DECIMAL(18,2) AS invoice_amount,
    count(*) FILTER (WHERE destination = 'dev') AS return_rows,
    coalesce(sum(net_value) FILTER (WHERE destination = 'dev'), 0)::DECIMAL(18,2) AS return_amount,
    (coalesce(sum(net_value) FILTER (WHERE destination = 'fact'), 0)
     - coalesce(sum(net_value) FILTER (WHERE destination = 'dev'), 0))::DECIMAL(18,2) AS difference
FROM routed GROUP BY ALL
