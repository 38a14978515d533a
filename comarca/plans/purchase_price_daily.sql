-- Daily purchase units and weighted purchase price.
SELECT CAST(posted_at AS DATE) AS day, warehouse_id, product_code,
    coalesce(sum(quantity), 0)::DOUBLE AS units,
    CASE WHEN coalesce(sum(quantity), 0) <> 0
         THEN sum(coalesce(unit_price, 0) * coalesce(quantity, 0)) / sum(quantity) ELSE 0 END::DOUBLE AS price
FROM stock_moves WHERE move_class = 200 GROUP BY ALL
