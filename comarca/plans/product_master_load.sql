-- Product dimension: null tokens, normalised code, supplier fallback, lowest sheet row per code, widths.
WITH rows_ AS (
    SELECT * FROM product_master
    WHERE NOT (product_code IS NULL AND product_name IS NULL AND short_name IS NULL AND ref_type IS NULL
        AND unit IS NULL AND barcode IS NULL AND supplier IS NULL AND supplier_2 IS NULL AND category IS NULL
        AND brand IS NULL AND product_type IS NULL AND content IS NULL AND status IS NULL AND list_price IS NULL)
),
tok AS (
    SELECT sheet_row,
        list_filter([COLUMNS(lambda c: c IN ('product_code','product_name','ref_type','unit','barcode','supplier',
            'supplier_2','category','product_type','content'))],
            lambda x: x NOT IN ('', 'nan', 'N/A', 'n/a', 'NULL', 'null', '-', '#N/A'))[1]
    FROM rows_
),
coded AS (
    SELECT * REPLACE (nullif(upper(regexp_replace(trim(product_code), '\.0$', '')), '') AS product_code,
        coalesce(supplier_2, supplier) AS supplier_2) FROM tok
),
firsts AS (
    SELECT product_code, arg_min(coded, sheet_row) AS r FROM coded WHERE product_code IS NOT NULL GROUP BY ALL
)
SELECT product_code[:50] AS product_code, r.product_name, r.ref_type[:10] AS ref_type, r.unit[:20] AS unit,
    r.barcode[:50] AS barcode, r.supplier[:100] AS supplier, r.supplier_2[:100] AS supplier_2,
    r.category[:100] AS category, r.product_type[:100] AS product_type, r.content[:100] AS content
FROM firsts
