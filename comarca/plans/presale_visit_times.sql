-- Visit duration of every presale order as HH:MM:SS.
WITH o AS (SELECT DISTINCT * FROM presale_orders),
d AS (SELECT *, date_diff('second', started_at, ended_at) AS s FROM o)
SELECT order_id, visit_date, zone_code, seller_code, status,
    CASE WHEN s IS NULL THEN '-'
         ELSE CASE WHEN s < 0 THEN '-' ELSE '' END
              || printf('%02d:%02d:%02d', abs(s) // 3600, (abs(s) % 3600) // 60, abs(s) % 60) END AS visit_time
FROM d
