-- Quota attainment of each zone's sellers per month.
WITH att AS {{quota_attainment_monthly}},
zones AS (
    SELECT nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code, min(zone_code) AS zone_code
    FROM seller_master GROUP BY 1 HAVING seller_code IS NOT NULL
)
SELECT z.zone_code, a.year, a.month, sum(a.quota) AS quota, sum(a.net)::DECIMAL(18,2) AS net, count(*) AS sellers,
    sum(a.net)::DOUBLE / sum(a.quota) * 100 AS attainment
FROM att a JOIN zones z USING (seller_code) GROUP BY ALL
