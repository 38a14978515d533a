-- Reporting month of every loaded file from its name.
WITH f AS (
    SELECT DISTINCT source_file FROM (SELECT source_file FROM invoice_lines UNION ALL SELECT source_file FROM product_reports)
    WHERE source_file IS NOT NULL
),
m AS (
    SELECT source_file,
        CASE WHEN regexp_matches(source_file, '(\d{4})[-_]?(\d{2})') THEN regexp_extract(source_file, '(\d{4})[-_]?(\d{2})', 1)::INT END AS y,
        CASE WHEN regexp_matches(source_file, '(\d{4})[-_]?(\d{2})') THEN regexp_extract(source_file, '(\d{4})[-_]?(\d{2})', 2)::INT END AS mo
    FROM f
)
SELECT source_file,
    CASE WHEN mo BETWEEN 1 AND 12 THEN y END AS year,
    CASE WHEN mo BETWEEN 1 AND 12 THEN mo END AS month,
    CASE WHEN mo BETWEEN 1 AND 12 THEN make_date(y, mo, 1) END AS period_start,
    CASE WHEN mo BETWEEN 1 AND 12 THEN last_day(make_date(y, mo, 1)) END AS period_end
FROM m
