"""Calendar and ERP append load against sequential plain-Python versions."""

import datetime as dt
import decimal

import pandas as pd

from comarca.plans import calendar, text_jobs

from test_text_functions import py_clean_name

D = dt.timedelta


def py_easter(y):
    a = y % 19
    b, c = divmod(y, 100)
    d, e = divmod(b, 4)
    f = (b + 8) // 25
    g = (b - f + 1) // 3
    h = (19 * a + b - d - g + 15) % 30
    i, k = divmod(c, 4)
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = (a + 11 * h + 22 * l_) // 451
    return dt.date(y, (h + l_ - 7 * m + 114) // 31, (h + l_ - 7 * m + 114) % 31 + 1)


def py_holidays(y):
    hs = {dt.date(y, m, d) for m, d in [(1, 1), (5, 1), (7, 20), (8, 7), (12, 8), (12, 25)]}
    for m, d in [(1, 6), (3, 19), (6, 29), (8, 15), (10, 12), (11, 1), (11, 11)]:
        x = dt.date(y, m, d)
        hs.add(x + D(days=1) if 1 <= x.weekday() <= 5 else x)
    e = py_easter(y)
    hs |= {e + D(days=o) for o in (-3, -2, 43, 60, 68)}
    for m, d in [(7, 20), (8, 7)]:
        if dt.date(y, m, d).weekday() == 6:
            hs.add(dt.date(y, m, d) + D(days=1))
    ordered = sorted(hs)
    i = 1
    while i < len(ordered):
        if ordered[i].weekday() == 0 and ordered[i] - D(days=1) == ordered[i - 1]:
            hs.discard(ordered[i])
            hs.add(ordered[i] + D(days=7))
            ordered = sorted(hs)
        i += 1
    return hs


def test_easter_and_july_2025(spark):
    assert py_easter(2024) == dt.date(2024, 3, 31) and py_easter(2026) == dt.date(2026, 4, 5)
    years = spark.createDataFrame([(2024,), (2025,), (2026,)], "year int")
    rows = calendar.calendar_for_years(years).collect()
    by_day = {r.cal_date: r for r in rows}
    assert len(rows) == 366 + 365 + 365
    assert by_day[dt.date(2025, 7, 28)].is_holiday == 1 and by_day[dt.date(2025, 7, 21)].is_holiday == 0
    for r in rows:
        hol = r.cal_date in py_holidays(r.year)
        sunday = r.cal_date.weekday() == 6
        assert r.is_holiday == int(hol or sunday), r.cal_date
        assert r.is_working_day == int(not hol and not sunday), r.cal_date
        assert r.day_id == r.cal_date.timetuple().tm_yday
        assert r.weekday_name == ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"][r.cal_date.weekday()]


def test_calendar_covers_sales_years(spark, sf_small):
    cal = calendar.working_day_calendar(spark, sf_small)
    years = {r.year for r in cal.select("year").distinct().collect()}
    sales = spark.read.parquet(f"{sf_small}/invoice_lines.parquet").where("sale_date IS NOT NULL")
    assert years == {r[0] for r in sales.selectExpr("year(sale_date)").distinct().collect()}
    assert cal.count() == cal.select("cal_date").distinct().count()


def py_erp(lines: pd.DataFrame, pairs):
    def fix(s):
        if s is None or (isinstance(s, float) and pd.isna(s)):
            return None
        for b, g in pairs:
            s = s.replace(b, g)
        return py_clean_name(s)

    files = lines.groupby("source_file")["loaded_at"].min().reset_index().sort_values(["loaded_at", "source_file"])
    stored = {}
    for f in files["source_file"]:
        part = lines[(lines.source_file == f) & lines.invoice_no.notna() & lines.doc_type.notna()].copy()
        part = part.sort_values(["product_code", "quantity", "line_id"], na_position="first", kind="mergesort")
        counters = {}
        for r in part.itertuples():
            k = (r.invoice_no, r.doc_type)
            counters[k] = counters.get(k, 0) + 1
            key = (r.invoice_no, r.doc_type, counters[k])
            if key not in stored:
                stored[key] = (fix(r.customer_name), fix(r.product_desc), r.line_id)
    return stored


def test_erp_append_matches_sequential_load(spark, sf_small):
    from comarca.functions.text import collect_char_fixes
    from comarca.sources.tables import read_table

    pairs = collect_char_fixes(read_table(spark, sf_small, "char_fixes"))
    lines = pd.read_parquet(f"{sf_small}/invoice_lines.parquet")
    expected = py_erp(lines, pairs)
    got = {
        (r.invoice_no, r.doc_type, r.line_no): (r.customer_name, r.product_desc, r.line_id)
        for r in text_jobs.erp_export_append_load(spark, sf_small).collect()
    }
    assert got == expected


def test_sales_per_working_day_matches_python(spark, sf_small):
    import calendar as pycal
    from collections import defaultdict

    from comarca.plans import analytics, sales_load

    staged = sales_load.sales_file_load(spark, sf_small).select("seller_code", "sale_date", "doc_type", "net_value").collect()
    holidays = {}
    def working(d):
        if d.year not in holidays:
            holidays[d.year] = py_holidays(d.year)
        return d.weekday() != 6 and d not in holidays[d.year]

    net = defaultdict(lambda: decimal.Decimal("0"))
    off_days = defaultdict(int)
    for r in staged:
        k = (r.seller_code, r.sale_date.year, r.sale_date.month)
        v = r.net_value or decimal.Decimal("0")
        net[k] += v if r.doc_type == "0" else (-v if r.doc_type == "1" else 0)
        off_days[k] += 0 if working(r.sale_date) else 1
    got = {(r.seller_code, r.year, r.month): r for r in analytics.sales_per_working_day(spark, sf_small).collect()}
    assert set(got) == set(net)
    for k, v in net.items():
        days = sum(working(dt.date(k[1], k[2], d)) for d in range(1, pycal.monthrange(k[1], k[2])[1] + 1))
        r = got[k]
        assert r.net == v and r.working_days == days and r.sold_on_non_working == off_days[k], k
        assert abs(r.net_per_day - float(v) / days) < 1e-9


def test_seller_working_day_coverage_matches_python(spark, sf_small):
    import calendar as pycal

    from comarca.plans import presale

    orders = pd.read_parquet(f"{sf_small}/presale_orders.parquet").drop_duplicates("order_id")
    orders = orders[orders.status != "ANULADO"]
    hol = {}

    def working(d):
        if d.year not in hol:
            hol[d.year] = py_holidays(d.year)
        return d.weekday() != 6 and d not in hol[d.year]

    days = {}
    for seller, d in zip(orders.seller_code, orders.visit_date):
        code = seller.strip()
        code = (code[:-2] if code.endswith(".0") else code).upper()
        if working(d):
            days.setdefault((code, d.year, d.month), set()).add(d)
    got = {(r.seller_code, r.year, r.month): r for r in presale.seller_working_day_coverage(spark, sf_small).collect()}
    assert set(got) == set(days)
    for k, ds in days.items():
        wd = sum(working(dt.date(k[1], k[2], i)) for i in range(1, pycal.monthrange(k[1], k[2])[1] + 1))
        assert got[k].days_with_orders == len(ds) and got[k].working_days == wd
        assert abs(got[k].coverage - len(ds) / wd * 100) < 1e-9
