-- Repeated (day, supplier) pairs of 2024.
SELECT sale_date, supplier, count(*) AS lines, sum(coalesce(net_value, 0))::DECIMAL(18,2) AS amount,
    min(line_id) AS min_line_id, max(line_id) AS max_line_id
FROM invoice_lines WHERE year(sale_date) = 2024 GROUP BY ALL HAVING count(*) > 1
