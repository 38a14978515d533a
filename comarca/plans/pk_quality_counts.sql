-- Null-key and repeated-key counts of the master sheets, with up to ten repeated keys.
WITH keys AS (
    SELECT 'customer_master' AS sheet,
        nullif(upper(regexp_replace(trim(CASE WHEN customer_code IN ('', 'nan', 'N/A', 'n/a', 'NULL', 'null', '-', '#N/A') THEN NULL ELSE customer_code END), '\.0$', '')), '') AS k
    FROM customer_master
    UNION ALL
    SELECT 'product_master',
        nullif(upper(regexp_replace(trim(CASE WHEN product_code IN ('', 'nan', 'N/A', 'n/a', 'NULL', 'null', '-', '#N/A') THEN NULL ELSE product_code END), '\.0$', '')), '')
    FROM product_master
    UNION ALL
    SELECT 'route_plan',
        CASE WHEN s IS NULL OR c IS NULL OR d IS NULL THEN NULL ELSE s || '|' || c || '|' || d END
    FROM (
        SELECT nullif(upper(regexp_replace(trim(CASE WHEN seller_code IN ('', 'nan', 'N/A', 'n/a', 'NULL', 'null', '-', '#N/A') THEN NULL ELSE seller_code END), '\.0$', '')), '') AS s,
            CASE WHEN customer_code IN ('', 'nan', 'N/A', 'n/a', 'NULL', 'null', '-', '#N/A') THEN NULL ELSE customer_code END AS c,
            CASE WHEN visit_day IN ('', 'nan', 'N/A', 'n/a', 'NULL', 'null', '-', '#N/A') THEN NULL ELSE visit_day END AS d
        FROM route_plan
    )
    UNION ALL
    SELECT 'quota_sheet', nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') FROM quota_sheet
),
per_key AS (SELECT sheet, k, count(*) AS n FROM keys WHERE k IS NOT NULL GROUP BY ALL),
totals AS (SELECT sheet, count(*) AS total_rows, count(*) FILTER (WHERE k IS NULL) AS null_key_rows FROM keys GROUP BY ALL),
dups AS (SELECT sheet, sum(n - 1) AS duplicate_key_rows FROM per_key GROUP BY ALL),
ex AS (
    SELECT sheet, string_agg(k, ',' ORDER BY k) AS examples FROM (
        SELECT sheet, k, row_number() OVER (PARTITION BY sheet ORDER BY k) AS rn FROM per_key WHERE n > 1
    ) WHERE rn <= 10 GROUP BY ALL
)
SELECT t.sheet, t.total_rows, t.null_key_rows, coalesce(d.duplicate_key_rows, 0)::BIGINT AS duplicate_key_rows,
    coalesce(e.examples, '') AS examples
FROM totals t LEFT JOIN dups d USING (sheet) LEFT JOIN ex e USING (sheet)
