-- Distinct code-name cells split into code, name and contact.
WITH cells AS (
    SELECT DISTINCT kind, raw FROM (
        SELECT 'product' AS kind, coalesce(product, '') AS raw FROM product_reports
        UNION ALL SELECT 'customer', coalesce(customer, '') FROM product_reports
        UNION ALL SELECT 'advisor', coalesce(advisor, '') FROM product_reports
    )
),
p AS (
    SELECT kind, raw, trim(raw) AS t FROM cells
),
q AS (
    SELECT kind, raw,
        CASE WHEN strpos(t, '-') > 0 THEN trim(t[:strpos(t, '-') - 1]) ELSE t END AS code,
        CASE WHEN strpos(t, '-') > 0 THEN trim(t[strpos(t, '-') + 1:]) ELSE '' END AS rest
    FROM p
)
SELECT kind, raw, code,
    CASE WHEN kind = 'advisor' THEN trim(regexp_replace(rest, '\s*\d+$', '')) ELSE rest END AS name,
    CASE WHEN kind = 'advisor' THEN nullif(regexp_extract(rest, '(\d+)$', 1), '') END AS contact
FROM q
