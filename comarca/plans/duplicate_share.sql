-- Share of duplicated staging keys.
WITH g AS (SELECT count(*) AS n FROM invoice_lines GROUP BY sale_date, customer_code, seller_code, product_code, invoice_no, doc_type)
SELECT coalesce(sum(n), 0)::BIGINT AS total_rows, count(*) FILTER (WHERE n > 1) AS duplicate_groups,
    coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS duplicated_rows,
    CASE WHEN coalesce(sum(n), 0) > 0 THEN (count(*) FILTER (WHERE n > 1)) / sum(n) * 100 ELSE 0 END::DOUBLE AS share
FROM g
