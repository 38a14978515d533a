-- Ten best-selling products per zone and month.
WITH staging AS {{sales_file_load}},
zones AS (
    SELECT nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code, min(zone_code) AS zone_code
    FROM seller_master GROUP BY 1 HAVING seller_code IS NOT NULL
),
net AS (
    SELECT z.zone_code, year(s.sale_date)::INT AS year, month(s.sale_date)::INT AS month, s.product_code,
        sum(CASE s.doc_type WHEN '0' THEN s.net_value WHEN '1' THEN -s.net_value ELSE 0 END)::DECIMAL(18,2) AS net
    FROM staging s JOIN zones z USING (seller_code) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone_code, year, month ORDER BY net DESC, product_code ASC)::INT AS rank FROM net
)
SELECT zone_code, year, month, rank, product_code, net FROM ranked WHERE rank <= 10
