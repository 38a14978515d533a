-- Rows 21..45 of the 2024 extract matching the terms "tienda" and "la", with the true count.
WITH e AS {{sales_report_extract}},
m AS (
    SELECT * FROM e
    WHERE (contains(lower(line_id::VARCHAR), 'tienda') OR contains(lower(strftime(sale_date, '%Y-%m-%d')), 'tienda')
           OR contains(lower(doc_type), 'tienda') OR contains(lower(invoice_no), 'tienda') OR contains(lower(customer_code), 'tienda')
           OR contains(lower(customer_name), 'tienda') OR contains(lower(seller_code), 'tienda') OR contains(lower(zone_code::VARCHAR), 'tienda')
           OR contains(lower(product_code), 'tienda') OR contains(lower(product_desc), 'tienda') OR contains(lower(supplier), 'tienda')
           OR contains(lower(category), 'tienda') OR contains(lower(quantity::VARCHAR), 'tienda')
           OR contains(lower(net_value::VARCHAR), 'tienda') OR contains(lower(cost::VARCHAR), 'tienda'))
      AND (contains(lower(line_id::VARCHAR), 'la') OR contains(lower(strftime(sale_date, '%Y-%m-%d')), 'la')
           OR contains(lower(doc_type), 'la') OR contains(lower(invoice_no), 'la') OR contains(lower(customer_code), 'la')
           OR contains(lower(customer_name), 'la') OR contains(lower(seller_code), 'la') OR contains(lower(zone_code::VARCHAR), 'la')
           OR contains(lower(product_code), 'la') OR contains(lower(product_desc), 'la') OR contains(lower(supplier), 'la')
           OR contains(lower(category), 'la') OR contains(lower(quantity::VARCHAR), 'la')
           OR contains(lower(net_value::VARCHAR), 'la') OR contains(lower(cost::VARCHAR), 'la'))
),
n AS (
    SELECT *, row_number() OVER (ORDER BY invoice_no NULLS FIRST, product_code NULLS FIRST, seller_code NULLS FIRST, customer_code NULLS FIRST, line_id) AS rn,
        count(*) OVER () AS total
    FROM m
)
SELECT rn, line_id, invoice_no, product_code, seller_code, customer_code, customer_name, net_value, total,
    (20 // 25 + 1)::INT AS page, ceil(total / 25)::INT AS pages, 20 + 25 < total AS has_more
FROM n WHERE rn > 20 AND rn <= 45
