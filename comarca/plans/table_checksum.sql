-- MD5 of each file's ascending line ids.
SELECT source_file, count(*) AS lines, md5(string_agg(line_id::VARCHAR, ',' ORDER BY line_id)) AS checksum
FROM invoice_lines GROUP BY ALL
