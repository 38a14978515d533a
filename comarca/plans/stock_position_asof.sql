-- Balance per key as of 2025-06-30.
SELECT warehouse_id, product_code, sum(coalesce(quantity, 0))::DOUBLE AS units, max(posted_at) AS last_move
FROM stock_moves WHERE CAST(posted_at AS DATE) <= DATE '2025-06-30' GROUP BY ALL
