"""Controls, master refresh, third parties and baskets against plain-Python answers over the same tables."""

import datetime as dt
import itertools
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from math import isclose

import pytest
from pyspark.sql import functions as F

from comarca.plans import baskets, controls, masters, presale, sales_load, staging, third_parties
from comarca.sources.tables import read_table

BOTH = pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])


def code(text):
    text = re.sub(r"\.0$", "", (text or "").strip(" ")).upper()
    return text or None


@BOTH
def test_sales_agree_with_the_ledger(spark, folder, request):
    base = request.getfixturevalue(folder)
    want = defaultdict(lambda: [0.0, 0.0])
    for r in sales_load.sales_file_load(spark, base).collect():
        if r.doc_type in ("0", "1"):
            want[r.sale_date.replace(day=1), code(r.warehouse_code), code(r.product_code)][0] += r.quantity * (1 if r.doc_type == "0" else -1)
    for m in read_table(spark, base, "stock_moves").collect():
        if 600 <= m.move_class <= 603:
            want[m.posted_at.date().replace(day=1), code(str(m.warehouse_id)), code(m.product_code)][1] -= m.quantity or 0
    got = {tuple(r)[:3]: tuple(r)[3:] for r in controls.sales_ledger_reconciliation(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, (invoiced, moved, difference) in got.items():
        assert isclose(invoiced, want[key][0], abs_tol=1e-6) and isclose(moved, want[key][1], abs_tol=1e-6)
        assert isclose(difference, invoiced - moved, abs_tol=1e-6)


def plain_supplier(name):
    name = name.strip()
    return None if name.lower() in ("", "nan", "none", "null", "n/a", "#n/a") or name == "0" else name


def test_supplier_names(spark):
    # Made-up names, some with blanks, odd cases or words for nothing.
    sold = ["Andina", "Andina", " Andina ", "ANDINA", None, "0", " nan", "N/A", "\tSur ", "0 0", ""]
    listed = [("Andina", None), ("Sur", "0"), (None, "Norte ")]
    lines = spark.createDataFrame([(s,) for s in sold], "supplier string")
    products = spark.createDataFrame(listed, "supplier string, supplier_2 string")
    catalog = {plain_supplier(n) for pair in listed for n in pair if n} - {None}
    names = {n for n in [*sold, *itertools.chain(*listed)] if n is not None}
    want = {n: (plain_supplier(n), sold.count(n), plain_supplier(n) in catalog) for n in names}
    got = controls.checked_suppliers(lines, products).collect()
    assert {r.raw_name: tuple(r)[1:] for r in got} == want and len(got) == len(want)


@BOTH
def test_evidence_and_audit_rows(spark, folder, request, tmp_path):
    base = request.getfixturevalue(folder)
    lines = read_table(spark, base, "invoice_lines").collect()
    key = lambda r: (r.sale_date, r.customer_code, r.seller_code, r.product_code, r.invoice_no, (r.doc_type or "").strip(" "))
    published = {key(r) for r in lines if not r.source_file.endswith("_r2.csv")}
    again = [r for r in lines if r.source_file.endswith("_r2.csv") and None not in key(r) and key(r)[-1] in ("0", "1") and key(r) in published]
    got = controls.validation_duplicate_lines(spark, base).collect()
    assert Counter((r.line_id, r.destination) for r in got) == Counter((r.line_id, "fact" if key(r)[-1] == "0" else "dev") for r in again)

    log = str(tmp_path / "log")
    first = controls.validation_audit_log(spark, base, dt.date(2025, 7, 1), log).collect()
    second = controls.validation_audit_log(spark, base, dt.date(2025, 7, 2), log).collect()
    assert len(first) == len(second) == len({r.source_file for r in lines if r.source_file.endswith("_r2.csv")})
    assert spark.read.parquet(log).count() == 2 * len(first)
    decided = {r.source_file: r for r in staging.sales_load_validation(spark, base).collect()}
    for r in first:
        dates = [x.sale_date for x in lines if x.source_file == r.source_file and x.sale_date]
        start = min(dates, default=dt.date(2025, 7, 1))
        assert (r.year, r.month, r.control_date) == (start.year, start.month, dt.date(2025, 7, 1)) and r.message
        assert (r.status == "OK") == decided[r.source_file].proceed and r.duplicates == decided[r.source_file].duplicates


@BOTH
def test_totals_after_the_duplicate_merge(spark, folder, request):
    base = request.getfixturevalue(folder)
    suppliers = defaultdict(list)
    for r in read_table(spark, base, "invoice_lines").collect():
        suppliers[r.line_id].append(r.supplier)
    kept = staging.staging_duplicate_merge(spark, base).collect()
    got = controls.merged_staging_totals(spark, base).collect()
    total = sum((r.net_value or 0 for r in kept), Decimal(0))
    days, names = {r.sale_date for r in kept} - {None}, {s for r in kept for s in suppliers[r.line_id]} - {None}
    assert [tuple(r) for r in got] == [(total, len(kept), len(days), len(names))]
    none = read_table(spark, base, "invoice_lines").limit(0)
    assert tuple(controls.control_totals(none).first()) == (0, 0, 0, 0)


def test_company_in_report_file_names(spark):
    rows = [("in/x_y_5_SUR.html", 5), ("in/x_y_5_SUR.html", 5), ("a_b_05_c", 5), ("a_b", 1), ("a_b_7_c", 7), ("a_b_7_c", 8), ("p_q_r_s/a_b_9_d", None)]
    reports = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "source_file string, source_id int, row_no int")
    got = {r.source_file: tuple(r)[1:] for r in controls.checked_report_files(reports).collect()}
    assert got == {
        "in/x_y_5_SUR.html": ("5", 2, True), "a_b_05_c": ("05", 1, False), "a_b": ("default", 1, False),
        "a_b_7_c": ("7", 2, False), "p_q_r_s/a_b_9_d": ("9", 1, False)}
    assert {r.row_no for r in controls.accepted_reports(reports).collect()} == {0, 1}


@BOTH
def test_third_parties(spark, folder, request, tmp_path):
    base = request.getfixturevalue(folder)
    fi, ff = third_parties.WINDOW
    plain = lambda text: unicodedata.normalize("NFKD", re.sub(r"[\x00-\x08\x0b\x0c\x0e-\x1f]", "", text))
    number = lambda text: int(text.strip(" ")) if text and re.fullmatch("[0-9]{1,18}", text.strip(" ")) else None
    customers = {r.customer_code: r for r in masters.customer_master_load(spark, base).collect()}
    want = {}
    for r in read_table(spark, base, "invoice_lines").collect():
        if r.sale_date and fi <= r.sale_date <= ff and (r.doc_type or "").strip(" ") in ("0", "1") and code(r.customer_code):
            c = customers.get(code(r.customer_code))
            nit, _, digit = ((c.tax_id if c else None) or "").partition("-")
            name = c and c.customer_name is not None and re.sub(r"\s+", " ", plain(c.customer_name)).strip()
            want[code(r.customer_code)] = (number(nit), number(digit), name if c and c.customer_name is not None else None,
                                           plain((c.neighborhood or "") + " " * 42 + (c.address or "")) if c else None, number(c.phone) if c else None)
    got = third_parties.accounting_third_parties(spark, base, out_dir=str(tmp_path / "out")).collect()
    assert {r.customer_code: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0


@BOTH
def test_products_bought_together(spark, folder, request):
    base = request.getfixturevalue(folder)
    bought = defaultdict(set)
    for r in sales_load.sales_file_load(spark, base).where("doc_type = '0'").collect():
        bought[r.invoice_no].add(r.product_code)
    singles = Counter(p for basket in bought.values() for p in basket)
    pairs = Counter(pair for basket in bought.values() for pair in itertools.combinations(sorted(basket), 2))
    got = {(r.product_a, r.product_b): r for r in baskets.products_bought_together(spark, base).collect()}
    assert {pair: r.invoices for pair, r in got.items()} == pairs
    for (a, b), r in got.items():
        n, all_baskets = r.invoices, len(bought)
        for value, expected in zip(r[3:], (n / all_baskets, n / singles[a], n / singles[b], n / singles[a] / (singles[b] / all_baskets)), strict=True):
            assert isclose(value, expected, rel_tol=1e-9)


def test_a_large_basket_is_paired_in_parts(spark):
    rows = spark.range(60).selectExpr("'one' as invoice_no", "concat('p', id) as product_code").unionByName(
        spark.createDataFrame([("two", "p1"), ("two", "p2"), ("three", "p3")], "invoice_no string, product_code string"))
    got = {(r.product_a, r.product_b): r.invoices for r in baskets.shared_baskets(rows, part_products=7).collect()}
    assert len(got) == 60 * 59 // 2 and got["p1", "p2"] == 2 and sum(got.values()) == len(got) + 1


@BOTH
def test_board_totals(spark, folder, request):
    base = request.getfixturevalue(folder)
    board = presale.presale_daily_report(spark, base).collect()
    got = {r.visit_date: r for r in presale.presale_board_totals(spark, base).collect()}
    assert got.keys() == {r.visit_date for r in board} | {None}
    for day, total in got.items():
        rows = [r for r in board if day in (None, r.visit_date)]
        assert total.zones == len(rows)
        for name in presale.BOARD_SUMS:
            assert total[name] == sum(r[name] for r in rows)
        assert isclose(total.coverage, 100 * total.served / total.planned if total.planned else 0)
        assert isclose(total.avg_ticket, float(total.value_total) / total.orders if total.orders else 0)
    empty = presale.presale_board_totals(spark, base, dt.date(1990, 1, 1), dt.date(1990, 1, 2)).collect()
    assert [tuple(r) for r in empty] == [(None, 0, 0, 0, 0.0, 0, 0.0, 0, 0, 0, 0, 0)]
