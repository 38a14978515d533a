"""Stock age, stockouts, demand and order follow-up against plain Python that goes day by day."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from comarca.functions.text import collect_char_fixes
from comarca.plans import demand, stock_health, text_jobs
from comarca.sources.tables import read_table

DAY = dt.timedelta(days=1)
AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(params=["sf_tiny", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def moves_by_key(spark, base):
    keys = defaultdict(lambda: defaultdict(list))
    for m in read_table(spark, base, "stock_moves").where("posted_at is not null").collect():
        keys[m.warehouse_id, m.product_code][m.posted_at.date()].append(m.quantity or 0.0)
    return keys


def test_oldest_units_leave_first(spark, base):
    want = {}
    for key, days in moves_by_key(spark, base).items():
        left = sum(q for day, moved in days.items() if day <= AS_OF for q in moved)
        for day in sorted((day for day in days if day <= AS_OF), reverse=True):
            entered = sum(q for q in days[day] if q > 0)
            if min(left, entered) >= 1e-6:
                want[*key, day] = (entered, min(left, entered), (AS_OF - day).days)
            left -= entered
    got = {tuple(r[:3]): tuple(r[3:]) for r in stock_health.stock_age_by_entry_day(spark, base, AS_OF).collect()}
    assert want and got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_days_without_stock(spark, base):
    keys = moves_by_key(spark, base)
    last, want = max(max(days) for days in keys.values()), {}
    for key, days in keys.items():
        balance, start, day = 0.0, None, min(days)
        while day <= last:
            balance += sum(days.get(day, ()))
            if balance < 1e-6:
                start, lowest = (day, balance) if start is None else (start, min(lowest, balance))
                want[*key, start] = (day, (day - start).days + 1, pytest.approx(lowest, abs=1e-6), day == last)
            else:
                start = None
            day += DAY
    got = {tuple(r[:3]): tuple(r[3:]) for r in stock_health.stockout_periods(spark, base).collect()}
    assert want and got == want


def test_orders_and_the_next_invoice(spark, base):
    orders = read_table(spark, base, "presale_orders")
    sales = demand.invoiced_sales(spark, base)
    sums = defaultdict(lambda: defaultdict(int))
    for r in sales.collect():
        sums[r.customer_code][r.sale_date] += r.net_value or 0
    want = {}
    for o in orders.where("status is null or status != 'ANULADO'").collect():
        code = (o.customer_code or "").strip(" ").removesuffix(".0").upper() or None
        days = [day for day in sums.get(code, ()) if o.visit_date and day >= o.visit_date]
        want[o.order_id] = (code, min(days, default=None))
    covered = Counter(want.values())
    got = demand.order_followup(orders, sales).collect()
    assert len(got) == len(want) and any(r.invoice_date for r in got)
    for r in got:
        code, day = want[r.order_id]
        rest = ((day - r.visit_date).days, sums[code][day], covered[code, day]) if day else (None, None, None)
        assert (r.customer_code, r.invoice_date, r.days_to_invoice, r.invoiced_value, r.orders_covered) == (code, day, *rest)


def test_forecast_sees_no_later_sales_and_beats_the_month_before(spark, sf_small):
    sales = demand.invoiced_sales(spark, sf_small).select("product_code", "sale_date", "quantity").toPandas()
    table = spark.createDataFrame(sales)
    rows = demand.forecast_units(table).toPandas()
    known = rows.dropna(subset="actual_units")
    error = lambda column: ((known[column] - known["actual_units"]) ** 2).sum()
    assert error("forecast_units") <= error("previous_units")
    assert rows["month"].nunique() == 13 and (rows["forecast_units"] >= 0).all()
    assert not rows.duplicated(["month", "product_code"]).any()

    units = defaultdict(float)
    for product, day, quantity in sales.itertuples(index=False):
        units[product, day.replace(day=1)] += quantity
    for row in known.itertuples():
        before = (row.month - DAY).replace(day=1)
        assert (row.actual_units, row.previous_units) == pytest.approx(
            (units.get((row.product_code, row.month), 0), units.get((row.product_code, before), 0)))

    month = sorted(set(rows["month"]))[6]
    changed = table.withColumn("quantity", F.when(F.col("sale_date") >= F.lit(month), 1000.0).otherwise(F.col("quantity")))
    pick = lambda frame: {r.product_code: r.forecast_units for r in frame.where(F.col("month") == F.lit(month)).collect()}
    assert pick(demand.forecast_units(changed)) == pytest.approx(pick(demand.forecast_units(table)))
    assert demand.forecast_units(table.limit(0)).count() == 0


def test_erp_customers_on_odd_texts(spark):
    """Names and codes are made up for the test."""
    kind = "sheet_row int, customer_code string, customer_name string, joined_on date, address string, neighborhood string, phone string"
    day = dt.date(2024, 5, 6)
    sheet = [
        (2, "12.0", "later", day, "x", "x", "1"),
        (1, " 12.0 ", "jos#  'el'  niño", None, None, "nan", "y" * 40),
        (3, "12", "a" * 149 + " b", day, "calle\n1", " ", None),
        (4, "NaN", "dropped", day, "", "", ""),
        (5, None, "dropped", day, "", "", ""),
    ]
    fixes = collect_char_fixes(spark.createDataFrame([("#", "é"), (None, "x")], "bad_text string, good_text string"))
    got = {tuple(r) for r in text_jobs.erp_customers(spark.createDataFrame(sheet, kind), fixes).collect()}
    assert got == {
        ("12.0", "JOSE EL NINO", dt.date(2020, 1, 1), "", "", "Y" * 30),
        ("12", "A" * 149, day, "CALLE1", "", ""),
    }
