-- Per portal file: rows read, discarded, keys that no earlier file stored, and in-file duplicates.
WITH k AS {{_product_fact_rows}},
per_key AS (SELECT source_file, count(*) AS n, min(source_file) OVER (PARTITION BY report_date, source_id, order_code, product_code) AS first_file
    FROM k GROUP BY source_file, report_date, source_id, order_code, product_code),
keys AS (SELECT source_file, count(*) FILTER (source_file = first_file) AS inserted, sum(n - 1) AS duplicates FROM per_key GROUP BY ALL),
rd AS (SELECT source_file, count(*) AS rows_read FROM product_reports GROUP BY ALL),
kept AS (SELECT source_file, count(*) AS kept FROM k GROUP BY ALL)
SELECT rd.source_file, rd.rows_read, rd.rows_read - coalesce(kept.kept, 0) AS discarded,
    coalesce(keys.inserted, 0) AS inserted, coalesce(keys.duplicates, 0)::BIGINT AS duplicates,
    CASE WHEN coalesce(kept.kept, 0) > 0 THEN 'OK' ELSE 'EMPTY' END AS status
FROM rd LEFT JOIN kept USING (source_file) LEFT JOIN keys USING (source_file)
