"""Published sales tables and the items fact against plain replays, one file and one row at a time."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comarca.plans import sales_items, sales_load, sales_publish
from comarca.sources.tables import read_table


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="comarca-sales-")


def replay(groups, files):
    """The report and the tables after applying every file's groups in turn."""
    tables, report = {}, []
    for order, name in enumerate(files, 1):
        counts = {"inserted": 0, "updated": 0, "unrouted": 0}
        for g in groups.get(name, []):
            key = (g.sale_date.year, g.customer_code, g.seller_code, g.product_code, g.invoice_no, g.doc_type)
            if g.doc_type not in ("0", "1"):
                counts["unrouted"] += 1
            elif key in tables:
                counts["updated"] += 1
                tables[key] = (tables[key][0], g.quantity, g.net_value, g.cost)
            else:
                counts["inserted"] += 1
                tables[key] = (g.sale_date, g.quantity, g.net_value, g.cost)
        rows = [sum(key[-1] == t for key in tables) for t in "01"]
        net = sum((row[2] if key[-1] == "0" else -row[2] for key, row in tables.items()), Decimal(0))
        report.append((name, order, sum(counts.values()), *counts.values(), *rows, net))
    return report, tables


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_every_file_is_reported_as_if_applied_alone(spark, root, folder, request):
    base = request.getfixturevalue(folder)
    lines = read_table(spark, base, "invoice_lines")
    files = [r.source_file for r in sales_load.file_order(lines).orderBy("load_order").collect()]
    groups = {}
    for g in sales_load.group_file_lines(sales_load.clean_sales_lines(lines)).where("kept").collect():
        groups.setdefault(g.source_file, []).append(g)
    report, tables = replay(groups, files)
    got = sales_publish.sales_publish_run(spark, base, root)
    assert [tuple(r) for r in got.orderBy("load_order").collect()] == report
    stored = sales_publish.sales_view(spark, root).collect()
    assert len(stored) == len(tables)
    for r in stored:
        key = (r.year, r.customer_code, r.seller_code, r.product_code, r.invoice_no, r.doc_type)
        assert tables[key] == (r.sale_date, r.quantity, r.net_value, r.cost)
    assert sales_publish.unrouted_groups(spark, root).count() == sum(r[5] for r in report)
    assert spark.read.parquet(f"{root}/staging").count() == 0


def test_files_may_arrive_in_several_runs(spark, root, sf_tiny):
    lines = read_table(spark, sf_tiny, "invoice_lines")
    whole = sales_publish.publish_sales(spark, lines, f"{root}/whole").orderBy("load_order").collect()
    early = [r.source_file for r in whole[: len(whole) // 2]]
    first = lines.where(lines.source_file.isin(early))
    assert sales_publish.publish_sales(spark, first, f"{root}/parts").count() == len(early)
    for _ in range(2):  # the second time, there is nothing new
        parts = sales_publish.publish_sales(spark, lines, f"{root}/parts").orderBy("load_order").collect()
        assert parts == whole
    columns = ["year", *sales_publish.COLUMNS]
    one, other = (sales_publish.sales_view(spark, f"{root}/{name}").select(columns) for name in ("whole", "parts"))
    assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def test_no_lines_publish_nothing(spark, root, sf_tiny):
    assert sales_publish.publish_sales(spark, read_table(spark, sf_tiny, "invoice_lines").limit(0), root).count() == 0


def fact_key(row):
    code = (row.warehouse_code or "").strip(" ")
    return row.invoice_no, row.product_code, row.line_no, code.removesuffix(".0").upper(), row.doc_type


def test_a_broken_off_move_is_put_right(spark, root, sf_tiny):
    staged = sales_load.sales_file_load(spark, sf_tiny)
    half = sales_items.new_items(staged.where("doc_type = '0'"), None)
    half.write.parquet(f"{root}/fact")  # as if the run had ended before staging was cleared
    done = sales_items.move_to_fact(spark, staged, root)
    keys = sales_items.with_fact_key(staged).select(*sales_items.FACT_KEY).distinct().count()
    assert done["inserted"] == keys - half.count() and done["pending"] == 0
    marked = sales_items.marked_processed(staged, half)
    assert marked.columns == [*staged.columns, "processed"] and marked.where("processed").count() >= half.count()


def test_published_rows_keep_what_came_first_without_another_shuffle(spark, root):
    columns = "year int, kind string, name string, customer string, net decimal(18,2), load_order int"
    # Made-up groups: a customer name that is missing at first, one that changes, and a group of neither table.
    made = [(2024, "invoices", "a", None, 1, 1), (2024, "invoices", "a", "late", 2, 3), (2024, "invoices", "b", "old", 5, 1),
            (2024, "invoices", "b", "new", 7, 2), (2024, "returns", "a", "other", 9, 2), (2024, None, "a", "none", 3, 1)]
    values = {c: F.lit(None).cast(sales_publish.TYPES.get(c, "string")) for c in sales_publish.COLUMNS}
    values |= {c: F.lit("k") for c in sales_publish.KEY} | {"product_code": F.col("name"), "customer_name": F.col("customer"), "net_value": F.col("net")}
    rows = [(*r[:4], Decimal(r[4]), r[5]) for r in made]
    groups = spark.createDataFrame(rows, columns).select("year", "kind", "load_order", *(v.alias(c) for c, v in values.items()))
    sales_publish.key_histories(groups, None).write.parquet(f"{root}/staging")
    published = sales_publish.published_rows(spark.read.parquet(f"{root}/staging"))
    got = {(r.kind, r.product_code, r.customer_name, int(r.net_value)) for r in published.collect()}
    assert got == {("invoices", "a", None, 2), ("invoices", "b", "old", 7), ("returns", "a", "other", 9)}
    assert published.count() == len(got)
    assert "Exchange" not in published._jdf.queryExecution().executedPlan().toString()


def test_staged_rows_are_computed_once(spark, root, sf_tiny):
    passed = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    staged = sales_load.sales_file_load(spark, sf_tiny)
    done = sales_items.move_to_fact(spark, staged.mapInArrow(run, staged.schema), root)
    assert passed.value == done["read"] == staged.count() > 0
