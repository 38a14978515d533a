-- Per file duplicate share and merge decision (1 % threshold).
WITH g AS (
    SELECT source_file, count(*) AS n FROM invoice_lines
    GROUP BY source_file, sale_date, customer_code, seller_code, product_code, invoice_no, doc_type
)
SELECT source_file, sum(n)::BIGINT AS rows, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
    count(*) FILTER (WHERE n > 1) / sum(n) * 100 AS share, count(*) FILTER (WHERE n > 1) / sum(n) * 100 < 1.0 AS merge
FROM g GROUP BY ALL
