-- Units invoiced and returned per product and year over the replayed staging table.
WITH staging AS {{sales_file_load}},
agg AS (
    SELECT product_code, year(sale_date)::INT AS year,
        coalesce(sum(quantity) FILTER (WHERE doc_type = '0'), 0)::DOUBLE AS invoiced_units,
        coalesce(sum(quantity) FILTER (WHERE doc_type = '1'), 0)::DOUBLE AS returned_units
    FROM staging WHERE doc_type IN ('0', '1') GROUP BY ALL
)
SELECT *, CASE WHEN invoiced_units <> 0 THEN returned_units / invoiced_units END AS return_rate FROM agg
