"""Odd export files and pages, and stream rows that arrive late. All file contents are made up for these tests."""

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from comarca.plans import sales_load
from comarca.sources.files import html_table_rows, read_delimited_any_encoding
from comarca.sources.tables import read_table
from comarca.streaming.sales_ingest import OUTPUT, SalesIngest


def test_delimited_files_with_line_breaks_in_quotes(spark, tmp_path):
    text = 'name{units\n"Café\nCentral"{3\n{x\nPeña{4\n'
    (tmp_path / "new.csv").write_bytes(text.encode("utf-8"))
    (tmp_path / "old.csv").write_bytes(text.encode("latin-1"))
    rows = read_delimited_any_encoding(spark, str(tmp_path), spark.createDataFrame([], "name string, units int").schema)
    for encoding in ("UTF-8", "ISO-8859-1"):
        got = {(r.name, r.units) for r in rows.where(F.col("encoding") == encoding).collect()}
        assert got == {("Café\nCentral", 3), (None, None), ("Peña", 4)}


def test_pages_in_latin1_with_repeated_headings_and_open_cells(spark, tmp_path):
    page = "<table><tr><th>Valor<th>Valor\n<tr><td>Café<td>2\n<tr><td>a</td><td> b </td></tr></table><table><tr><td>x</table>"
    (tmp_path / "old.html").write_bytes(page.encode("latin-1"))
    (tmp_path / "cut.html").write_bytes("<table><tr><td>Ñ<tr><td>1".encode())
    (tmp_path / "none.html").write_bytes(b"</table><p>nothing")
    rows = html_table_rows(spark, str(tmp_path)).collect()
    got = sorted((r.file_name.rsplit("/", 1)[1], r.row_no, r.header, r.cells) for r in rows)
    assert got == [
        ("cut.html", 1, ["Ñ"], ["1"]),
        ("old.html", 1, ["Valor", "Valor"], ["Café", "2"]),
        ("old.html", 2, ["Valor", "Valor"], ["a", " b "]),
    ]


def test_lines_after_their_file_was_applied_still_count(spark, sf_tiny, tmp_path):
    lines = read_table(spark, sf_tiny, "invoice_lines").where("line_id is not null")
    files = [r.source_file for r in sales_load.file_order(lines).orderBy("load_order").limit(3).collect()]
    lines = lines.where(F.col("source_file").isin(files))
    late = (F.col("source_file") == files[0]) & (F.col("line_id") % 3 == 0)
    want = sales_load.sales_staging(lines).select(*OUTPUT)
    ingest = SalesIngest(spark, str(tmp_path))
    ingest.handle(lines.where(~late), 0)
    ingest.finish()
    assert not want.exceptAll(ingest.table()).isEmpty()
    for batch in (1, 1, 2):
        ingest.handle(lines, batch)
        got = ingest.table()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert ingest.buffered().count() == lines.count()


def test_lines_are_not_shuffled_to_learn_their_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("name\nniño\nana\n".encode("latin-1"))
    (tmp_path / "b.csv").write_bytes("name\nniño\nana\n".encode())
    rows = read_delimited_any_encoding(spark, str(tmp_path), StructType([StructField("name", StringType())]))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        assert sorted((r.encoding, r.name) for r in rows.collect()) == [(e, n) for e in ("ISO-8859-1", "UTF-8") for n in ("ana", "niño")]
        plan = rows._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sales_files_are_folded_once(spark, sf_tiny, tmp_path, monkeypatch):
    passed, keys, replay = spark.sparkContext.accumulator(0), [], sales_load.replay

    def counted(*args):
        rows = replay(*args)
        keys.append(rows.count())

        def run(batches):
            for batch in batches:
                passed.add(batch.num_rows)
                yield batch

        return rows.mapInArrow(run, rows.schema)

    monkeypatch.setattr(sales_load, "replay", counted)
    ingest = SalesIngest(spark, str(tmp_path))
    ingest.handle(read_table(spark, sf_tiny, "invoice_lines"), 0)
    ingest.finish()
    assert passed.value == sum(keys) > 0


def test_lines_that_arrive_are_read_once_for_their_files_and_once_to_be_stored(spark, sf_tiny, tmp_path):
    passed = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    lines = read_table(spark, sf_tiny, "invoice_lines")
    SalesIngest(spark, str(tmp_path)).handle(lines.mapInArrow(run, lines.schema), 0)
    assert passed.value == 2 * lines.count() > 0


def test_a_buffer_without_lists_of_files_is_continued(spark, sf_tiny, tmp_path):
    lines = read_table(spark, sf_tiny, "invoice_lines")
    # Missing invoice numbers, made up for this test.
    odd = lines.withColumn("invoice_no", F.when(F.col("line_id") % 7 > 0, F.col("invoice_no")))
    early = F.col("line_id") % 2 == 0
    odd.where(early).write.parquet(f"{tmp_path}/buffer/batch=0")
    ingest = SalesIngest(spark, str(tmp_path))
    for batch in (1, 1):
        ingest.handle(odd.where(~early), batch)
    ingest.finish()
    want, got = sales_load.sales_staging(odd).select(*OUTPUT), ingest.table()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()
