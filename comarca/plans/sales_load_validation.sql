-- Re-export totals against published invoices and returns, with the decision.
WITH l AS (SELECT *, trim(doc_type) AS t, source_file LIKE '%\_r2.csv' ESCAPE '\' AS stg FROM invoice_lines),
win AS (SELECT source_file, min(sale_date) AS ws, max(sale_date) AS we FROM l WHERE stg GROUP BY ALL),
st AS (
    SELECT w.source_file, count(*) AS staging_rows, sum(coalesce(l.net_value, 0)) AS staging_net,
        sum(coalesce(l.net_value, 0)) FILTER (WHERE l.t = '0') AS s0,
        sum(coalesce(l.net_value, 0)) FILTER (WHERE l.t = '1') AS s1
    FROM win w JOIN l ON l.source_file = w.source_file AND l.sale_date BETWEEN w.ws AND w.we GROUP BY ALL
),
pub AS (
    SELECT w.source_file,
        count(*) FILTER (WHERE l.t = '0') AS fact_rows, sum(coalesce(l.net_value, 0)) FILTER (WHERE l.t = '0') AS fact_net,
        count(*) FILTER (WHERE l.t = '1') AS dev_rows, sum(coalesce(l.net_value, 0)) FILTER (WHERE l.t = '1') AS dev_net
    FROM win w JOIN l ON NOT l.stg AND l.sale_date BETWEEN w.ws AND w.we GROUP BY ALL
),
dup AS (
    SELECT w.source_file, count(*) AS duplicates
    FROM win w JOIN l s ON s.source_file = w.source_file AND s.sale_date BETWEEN w.ws AND w.we AND s.t IN ('0', '1')
    WHERE EXISTS (SELECT 1 FROM l p WHERE NOT p.stg AND p.t = s.t AND p.sale_date = s.sale_date
        AND p.customer_code = s.customer_code AND p.seller_code = s.seller_code
        AND p.product_code = s.product_code AND p.invoice_no = s.invoice_no)
    GROUP BY ALL
),
o AS (
    SELECT w.source_file, w.ws AS window_start, w.we AS window_end,
        coalesce(st.staging_rows, 0)::BIGINT AS staging_rows, coalesce(st.staging_net, 0)::DECIMAL(18,2) AS staging_net,
        coalesce(p.fact_rows, 0)::BIGINT AS fact_rows, coalesce(p.fact_net, 0)::DECIMAL(18,2) AS fact_net,
        coalesce(p.dev_rows, 0)::BIGINT AS dev_rows, coalesce(p.dev_net, 0)::DECIMAL(18,2) AS dev_net,
        ((coalesce(st.s0, 0) - coalesce(p.fact_net, 0)) + (coalesce(st.s1, 0) - coalesce(p.dev_net, 0)))::DECIMAL(18,2) AS difference,
        coalesce(d.duplicates, 0)::BIGINT AS duplicates
    FROM win w LEFT JOIN st USING (source_file) LEFT JOIN pub p USING (source_file) LEFT JOIN dup d USING (source_file)
)
SELECT *,
    CASE WHEN abs(difference) <= 100 AND duplicates = 0 THEN 'CONTINUAR_NORMAL'
         WHEN abs(difference) <= 100 AND duplicates <= 100 THEN 'CONTINUAR_CON_ADVERTENCIA'
         WHEN abs(difference) <= 100 THEN 'CONTINUAR_DUPLICADOS_PREEXISTENTES'
         ELSE 'REVISION_MANUAL_REQUERIDA' END AS action,
    NOT (abs(difference) > 100) AS proceed
FROM o
