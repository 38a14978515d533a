-- (shared) daily presale board per zone over every order (no date window).
WITH o AS (SELECT DISTINCT * FROM presale_orders),
zones AS (
    SELECT nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code, min(zone_code) AS zone_code
    FROM seller_master GROUP BY 1 HAVING seller_code IS NOT NULL
),
plan AS (
    SELECT z.zone_code, upper(trim(r.visit_day)) AS visit_day,
        count(DISTINCT nullif(upper(regexp_replace(trim(r.customer_code), '\.0$', '')), '')) AS planned
    FROM route_plan r JOIN zones z ON z.seller_code = nullif(upper(regexp_replace(trim(r.seller_code), '\.0$', '')), '')
    GROUP BY ALL
),
day AS (
    SELECT visit_date, zone_code, min(seller_code) AS agent_code,
        count(DISTINCT customer_code) FILTER (WHERE status <> 'ANULADO') AS served,
        count(*) FILTER (WHERE status <> 'ANULADO') AS orders,
        count(*) FILTER (WHERE status <> 'ANULADO' AND on_route = 1) AS on_route_orders,
        count(*) FILTER (WHERE status <> 'ANULADO' AND NOT coalesce(on_route = 1, false)) AS off_route_orders,
        count(*) FILTER (WHERE status = 'PENDIENTE') AS pending,
        coalesce(sum(new_customer) FILTER (WHERE status <> 'ANULADO'), 0)::BIGINT AS new_customers,
        coalesce(sum(order_value) FILTER (WHERE status <> 'ANULADO'), 0)::DECIMAL(18,2) AS value_total,
        coalesce(sum(exchange_value) FILTER (WHERE status <> 'ANULADO'), 0)::DECIMAL(18,2) AS exchange_total,
        min(started_at) AS first_start, max(ended_at) AS last_end,
        avg(date_diff('microsecond', started_at, ended_at) / 1000000.0)
            FILTER (WHERE status <> 'ANULADO' AND started_at IS NOT NULL AND ended_at IS NOT NULL) AS avg_visit_seconds
    FROM o GROUP BY ALL
)
SELECT d.visit_date, d.zone_code, d.agent_code, coalesce(p.planned, 0)::BIGINT AS planned, d.served, d.orders,
    d.on_route_orders, d.off_route_orders, d.pending, d.new_customers, d.value_total, d.exchange_total,
    d.first_start, d.last_end, d.avg_visit_seconds,
    CASE WHEN coalesce(p.planned, 0) > 0 THEN d.served / p.planned * 100 ELSE 0 END::DOUBLE AS coverage,
    CASE WHEN d.orders > 0 THEN d.value_total::DOUBLE / d.orders ELSE 0 END::DOUBLE AS avg_ticket
FROM day d LEFT JOIN plan p ON p.zone_code = d.zone_code
    AND p.visit_day = ['LUNES','MARTES','MIERCOLES','JUEVES','VIERNES','SABADO','DOMINGO'][isodow(d.visit_date)]
