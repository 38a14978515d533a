"""File-level readers: delimited exports of unknown encoding and HTML report pages.

``read_delimited_any_encoding``
    Exports come from systems writing UTF-8 or Latin-1 (ISO-8859-1). Spark's
    CSV reader splits every file as ISO-8859-1, which maps each byte to one
    character: separators and quotes are ASCII, so the fields are right in
    either encoding. A file counts as UTF-8 only if ``is_valid_utf8`` holds for
    all its fields; these are then decoded and cast. Quoted fields may hold
    line breaks, so one task reads a whole file. The verdicts, one row a file,
    are sent to the tasks, so that the lines are never shuffled.

``html_table_rows``
    Supplier portals deliver reports as HTML pages. Each page is read whole
    (``binaryFile``: a page is one report, small) and the first ``<table>`` is
    parsed with the standard-library HTML parser inside ``mapInPandas``; the
    first row gives the header.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The functions below run inside Python tasks; shipping this module by value
# lets workers run them without the package being installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_delimited_any_encoding(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                                sep: str = "{", header: bool = True) -> DataFrame:
    """Rows of delimited files, each file decoded as UTF-8 when valid, else Latin-1.

    Adds ``file_name`` and ``encoding`` columns in front of the schema's columns.
    A field that does not fit its column's type is null.
    """
    names = schema.fieldNames()
    raw = (
        spark.read.options(encoding="ISO-8859-1", sep=sep, header=header, multiLine=True,
                           ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(paths)
        .select(F.col("_metadata.file_path").alias("file_name"), F.struct(*[F.col(f"`{n}`") for n in names]).alias("r"))
    )
    valid = F.forall(F.array(*[F.encode(F.col("r")[n], "ISO-8859-1") for n in names]),
                     lambda b: b.isNull() | F.is_valid_utf8(b))
    per_file = raw.groupBy("file_name").agg(F.bool_and(valid).alias("utf8"))
    rows = raw.join(F.broadcast(per_file), "file_name").select("file_name", "utf8", "r.*")
    return rows.select(
        "file_name",
        F.when(F.col("utf8"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        *[F.when(F.col("utf8"), F.decode(F.encode(F.col(f"`{f.name}`"), "ISO-8859-1"), "UTF-8")).otherwise(F.col(f"`{f.name}`"))
          .try_cast(f.dataType).alias(f.name) for f in schema.fields],
    )


class _FirstTable(HTMLParser):
    """Collects the rows of the first <table> of a document (cell text, entities resolved).

    Cells and rows that the page leaves open end where the next one begins or
    the table ends; the blanks before that point are layout, not text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.depth = 0
        self.done = False
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def end_cell(self, left_open: bool = True) -> None:
        if self.cell is not None:
            text = "".join(self.cell)
            self.row.append(text.rstrip() if left_open else text)
            self.cell = None

    def end_row(self) -> None:
        self.end_cell()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self.end_row()
            self.row = []
        elif self.depth == 1 and tag in ("td", "th"):
            self.end_cell()
            self.row = [] if self.row is None else self.row
            self.cell = []

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.end_row()
                self.done = True
        elif self.depth == 1 and tag in ("td", "th"):
            self.end_cell(left_open=False)
        elif self.depth == 1 and tag == "tr":
            self.end_row()

    def handle_data(self, data):
        if self.cell is not None and self.depth == 1:
            self.cell.append(data)

    def close(self):
        super().close()
        self.end_row()


def first_table(html: str) -> list[list[str]]:
    p = _FirstTable()
    p.feed(html)
    p.close()
    return p.rows


def page_text(content: bytes) -> str:
    """A page's text: UTF-8 where its bytes are valid, else Latin-1."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("latin-1")


HTML_ROWS_SCHEMA = "file_name string, row_no int, header array<string>, cells array<string>"


def _parse_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"file_name": [], "row_no": [], "header": [], "cells": []}
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = first_table(page_text(bytes(content)))
            if not rows:
                continue
            for i, row in enumerate(rows[1:], start=1):
                out["file_name"].append(path)
                out["row_no"].append(i)
                out["header"].append(rows[0])
                out["cells"].append(row)
        if out["file_name"]:
            yield pd.DataFrame(out)


def html_table_rows(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per data row of the first HTML table of each page: its cells beside those of the first row."""
    pages = spark.read.format("binaryFile").load(paths).select("path", "content")
    return pages.mapInPandas(_parse_pages, HTML_ROWS_SCHEMA)
