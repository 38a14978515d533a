-- Report pick lists, the first 300 of each by label then id.
WITH agency AS (
    SELECT 'agency' AS catalog, agency_code::VARCHAR AS id, concat_ws(' - ', agency_code::VARCHAR, min(agency_name)) AS label
    FROM seller_master WHERE agency_code IS NOT NULL GROUP BY agency_code
),
supplier AS (SELECT DISTINCT 'supplier' AS catalog, trim(supplier) AS id, trim(supplier) AS label FROM product_master WHERE trim(supplier) <> ''),
category AS (SELECT DISTINCT 'category' AS catalog, trim(category) AS id, trim(category) AS label FROM product_master WHERE trim(category) <> ''),
brand AS (SELECT DISTINCT 'brand' AS catalog, trim(brand) AS id, trim(brand) AS label FROM product_master WHERE trim(brand) <> ''),
active AS (
    SELECT nullif(upper(regexp_replace(trim(product_code), '\.0$', '')), '') AS id, trim(short_name) AS short, sheet_row
    FROM product_master
    WHERE upper(trim(status)) IN ('ACTIVO', 'DISPONIBLE') AND trim(product_code) <> ''
),
product AS (
    SELECT 'product' AS catalog, id, coalesce(nullif(arg_min(short, sheet_row), ''), id) AS label
    FROM active WHERE id IS NOT NULL GROUP BY id
),
alls AS (SELECT * FROM agency UNION ALL SELECT * FROM supplier UNION ALL SELECT * FROM category
         UNION ALL SELECT * FROM brand UNION ALL SELECT * FROM product)
SELECT catalog, id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY catalog ORDER BY label, id) AS rn FROM alls
) WHERE rn <= 300
