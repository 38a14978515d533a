-- Fill rate per supplier portal and month.
WITH f AS {{product_report_load}}
SELECT source_id, year(report_date)::INT AS year, month(report_date)::INT AS month,
    sum(ordered)::DECIMAL(18,2) AS ordered, sum(short)::DECIMAL(18,2) AS short,
    CASE WHEN sum(ordered) <> 0 THEN (sum(ordered) - sum(short))::DOUBLE / sum(ordered)::DOUBLE * 100 ELSE 100 END AS service_level,
    count(*) FILTER (WHERE short > 0) AS short_lines
FROM f GROUP BY ALL
