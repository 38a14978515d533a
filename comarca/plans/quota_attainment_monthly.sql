-- Quota rows against the seller's monthly net sales.
WITH staging AS {{sales_file_load}},
quotas AS {{quota_load}},
net AS (
    SELECT seller_code, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
        sum(CASE doc_type WHEN '0' THEN net_value WHEN '1' THEN -net_value ELSE 0 END)::DECIMAL(18,2) AS net
    FROM staging GROUP BY ALL
)
SELECT q.seller_code, q.year, q.month, q.quota, coalesce(n.net, 0)::DECIMAL(18,2) AS net,
    coalesce(n.net, 0)::DOUBLE / q.quota * 100 AS attainment
FROM quotas q LEFT JOIN net n USING (seller_code, year, month)
