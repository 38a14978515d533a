-- Weekly coverage per zone over the whole order history.
SELECT zone_code, date_trunc('week', visit_date)::DATE AS week_start, sum(planned)::BIGINT AS planned,
    sum(served)::BIGINT AS served, sum(orders)::BIGINT AS orders,
    CASE WHEN sum(planned) > 0 THEN sum(served) / sum(planned) * 100 ELSE 0 END::DOUBLE AS coverage
FROM {{_presale_board}} GROUP BY ALL
