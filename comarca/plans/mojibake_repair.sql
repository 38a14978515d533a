-- Lines per text column holding each known damaged character, summed over the characters.
WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(lambda c: c NOT IN ('line_id', 'loaded_at', 'sale_date', 'quantity', 'net_value', 'cost', 'line_no'))
             FROM invoice_lines)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    (count(*) FILTER (WHERE contains(v, '┴')) + count(*) FILTER (WHERE contains(v, '╔'))
     + count(*) FILTER (WHERE contains(v, '═')) + count(*) FILTER (WHERE contains(v, 'Ë'))
     + count(*) FILTER (WHERE contains(v, '┌')) + count(*) FILTER (WHERE contains(v, 'Ð'))
     + count(*) FILTER (WHERE contains(v, '"')))::BIGINT AS corrections
FROM cells GROUP BY ALL
