-- Wide quota sheet to monthly rows of sellers known to the commercial structure.
WITH cells AS (
    UNPIVOT (SELECT * FROM quota_sheet) ON COLUMNS('^cuota_') INTO NAME col VALUE quota
),
parsed AS (
    SELECT nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code, sheet_row,
        regexp_extract(col, '^cuota_([a-z]+)_(\d{4})$', 2)::INT AS year,
        list_position(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'],
            regexp_extract(col, '^cuota_([a-z]+)_(\d{4})$', 1)) AS month,
        quota::DOUBLE AS quota
    FROM cells
),
valid AS (
    SELECT DISTINCT nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code FROM seller_master
),
kept AS (
    SELECT seller_code, year, month, arg_min(quota, sheet_row) AS quota
    FROM parsed
    WHERE seller_code IS NOT NULL AND quota IS NOT NULL AND quota <> 0
      AND seller_code IN (SELECT seller_code FROM valid WHERE seller_code IS NOT NULL)
    GROUP BY ALL
)
SELECT seller_code, printf('%04d%02d', year, month) AS period, year::INT AS year, month::INT AS month,
    upper(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre','octubre','noviembre','diciembre'][month]) AS month_name,
    quota
FROM kept
