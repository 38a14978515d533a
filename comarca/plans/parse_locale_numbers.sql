-- Distinct money texts parsed by the loader rule and the rightmost-separator rule.
WITH raw AS (
    SELECT DISTINCT raw FROM (SELECT cost_value AS raw FROM product_reports UNION ALL SELECT sale_value FROM product_reports)
    WHERE raw IS NOT NULL
),
s AS (SELECT raw, regexp_replace(trim(raw), '[\x{00A0}$\s]', '', 'g') AS s FROM raw),
forms AS (
    SELECT raw,
        CASE WHEN contains(s, '.') AND contains(s, ',') THEN replace(replace(s, '.', ''), ',', '.')
             WHEN contains(s, ',') THEN replace(s, ',', '.') ELSE s END AS loader,
        CASE WHEN contains(s, '.') AND contains(s, ',') AND
                  length(s) - strpos(reverse(s), ',') > length(s) - strpos(reverse(s), '.')
             THEN replace(replace(s, '.', ''), ',', '.')
             WHEN contains(s, '.') AND contains(s, ',') THEN replace(s, ',', '')
             WHEN length(s) - length(replace(s, ',', '')) = 1 AND NOT contains(s, '.') THEN replace(s, ',', '.')
             ELSE replace(s, ',', '') END AS rightmost
    FROM s
)
SELECT raw,
    coalesce(TRY_CAST(regexp_replace(loader, '[^0-9.\-]', '', 'g') AS DOUBLE), 0) AS value,
    coalesce(TRY_CAST(regexp_replace(rightmost, '[^0-9.\-]', '', 'g') AS DOUBLE), 0) AS value_rightmost
FROM forms
