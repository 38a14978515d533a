"""Approximate aggregates against exact brute-force answers within their stated error."""

import math

from comarca.plans import presale, staging

from table_checks import data_root, duck


def test_distinct_customers_within_five_percent(spark):
    sf_small = str(data_root() / "sf0.1")
    got = {
        (r.product_code, r.year, r.month): (r.customers_approx, r.lines)
        for r in staging.approx_distinct_customers_by_product_month(spark, sf_small).collect()
    }
    exact = duck(sf_small).execute("""
        WITH l AS (
            SELECT nullif(upper(regexp_replace(trim(product_code), '\\.0$', '')), '') AS product_code,
                   nullif(upper(regexp_replace(trim(customer_code), '\\.0$', '')), '') AS customer_code,
                   sale_date
            FROM invoice_lines WHERE trim(doc_type) = '0' AND sale_date IS NOT NULL)
        SELECT product_code, year(sale_date), month(sale_date), count(DISTINCT customer_code), count(*)
        FROM l GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for p, y, m, n, lines in exact:
        approx, got_lines = got[(p, y, m)]
        assert got_lines == lines
        assert abs(approx - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_tolerance(spark, sf_small):
    got = {(r.zone_code, r.year, r.month): r for r in presale.approx_order_value_quantiles(spark, sf_small).collect()}
    groups = duck(sf_small).execute("""
        WITH o AS (SELECT DISTINCT * FROM presale_orders WHERE status <> 'ANULADO')
        SELECT zone_code, year(visit_date), month(visit_date), list_sort(list(order_value::DOUBLE))
        FROM o GROUP BY ALL""").fetchall()
    assert len(got) == len(groups)
    for z, y, m, values in groups:
        r = got[(z, y, m)]
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.median), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            window = values[max(0, target - 1 - slack): target + slack]
            assert v in window, (z, y, m, q, v)
