-- Quota-sheet sellers unknown to the commercial structure, first ten.
WITH cells AS (
    UNPIVOT (SELECT * FROM quota_sheet) ON COLUMNS('^cuota_') INTO NAME col VALUE quota
),
q AS (
    SELECT DISTINCT nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code
    FROM cells WHERE quota IS NOT NULL AND quota <> 0
),
valid AS (SELECT DISTINCT nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code FROM seller_master)
SELECT seller_code FROM q
WHERE seller_code IS NOT NULL AND seller_code NOT IN (SELECT seller_code FROM valid WHERE seller_code IS NOT NULL)
ORDER BY seller_code LIMIT 10
