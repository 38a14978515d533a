"""Exact nearest vectors by inner product, searched cell by cell."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.lineage import cut

#: Rows that a task holds at once, and queries that it compares with them at once.
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 50


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in floating point wherever that is exact."""
    width = min(one.shape[1], other.shape[1])
    one, other = one[:, :width], other[:, :width]
    if np.abs(one).max(initial=0) * np.abs(other).max(initial=0) * width < 2**53:
        return (one @ other.T).astype(np.int64)
    return one.astype(np.int64) @ other.astype(np.int64).T


def _best(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of ``rows`` for each query, as ``query_id``, ``vec_id`` and ``score``."""
    vec_id, vector = rows.column("vec_id").to_numpy(), _matrix(rows.column("vector").combine_chunks())
    for at in range(0, len(queries), BLOCK_QUERIES):
        part = queries.slice(at, BLOCK_QUERIES)
        query_id = part.column("vec_id").to_numpy()
        score = _products(_matrix(part.column("vector").combine_chunks()), vector)
        own = query_id[:, None] == vec_id
        score[own] = np.iinfo(np.int64).min
        least = np.partition(score, -min(k, len(vec_id)), axis=1)[:, -min(k, len(vec_id))]
        one, other = np.nonzero((score >= least[:, None]) & ~own)
        order = np.lexsort((vec_id[other], -score[one, other], one))
        one, other = one[order], other[order]
        kept = np.arange(len(one)) - np.searchsorted(one, one) < k
        one, other = one[kept], other[kept]
        arrays = [pa.array(found) for found in (query_id[one], vec_id[other], score[one, other])]
        yield pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])


def most_similar(vectors: DataFrame, queries: str, k: int = 5, cells: int = 16, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that the condition ``queries`` picks.

    Components become whole numbers, ``floor(scale * x)``. Pivots (a sample of
    ``cells`` queries) split all rows, queries among them, into Voronoi cells.
    A row at distance ``d`` from its pivot scores within ``d`` times the query's
    length of what the pivot scores. The summary of a cell holds its radius, its
    longest row and the distance within which ``k + 1`` rows lie. From these
    follow a score that a query reaches for certain, and the cells that cannot
    come up to it. The query is copied to all other cells and compared there in
    full; rows are shuffled once and never copied. Cells of more than an even
    share of the rows are divided. Where vectors have no groups, few cells can be
    left out, and what travels is the queries, the smaller side.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller ``vec_id``. Vectors that are null or hold null or non-finite
    components take no part; a shorter vector counts as ending in zeros. A
    query is never its own result. Repeated rows count once; an empty table
    gives no rows.
    """
    fine = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fine_rows = vectors.filter(fine).select("vec_id", whole.alias("vector"), F.expr(queries).alias("asks"))
    rows = cut(fine_rows.groupBy("vec_id", "vector").agg(F.bool_or("asks").alias("asks")))
    chosen = rows.filter("asks").orderBy(F.xxhash64("vec_id")).limit(cells).select("vector").toPandas()["vector"]
    if chosen.empty:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _matrix(pa.array(chosen, pa.list_(pa.float64())))

    def measured(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vectors' products with the pivots, their squared lengths, and those of the pivots."""
        found = _matrix(batch.column("vector"), pivots.shape[1])
        return found[:, : pivots.shape[1]] @ pivots.T, (found**2).sum(1), (pivots**2).sum(1)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                products, squares, pivot_squares = measured(batch)
                apart = np.maximum(0, squares[:, None] - 2 * products + pivot_squares)
                cell = apart.argmin(1)
                distance = np.sqrt(apart[np.arange(len(cell)), cell]) * (1 + 1e-9) + 1e-3
                arrays = [pa.array(cell, pa.int32()), pa.array(distance), pa.array(np.sqrt(squares))]
                yield pa.RecordBatch.from_arrays([*arrays, *batch.columns], ["cell", "distance", "length", *batch.schema.names])

    kinds = "cell int, distance double, length double, vec_id long, vector array<double>, asks boolean"
    placed = cut(rows.mapInArrow(place, kinds))
    count, radius, longest = (np.zeros(len(pivots)) for _ in range(3))
    sums = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("r"), F.max("length").alias("l"))
    for row in sums.collect():
        count[row["cell"]], radius[row["cell"]], longest[row["cell"]] = row["n"], row["r"], row["l"]
    # An id may have several vectors; it counts with its farthest one.
    ids = placed.groupBy("cell", "vec_id").agg(F.max("distance").alias("distance"))
    near = np.full(len(pivots), np.inf)
    nearest = ids.withColumn("place", F.row_number().over(Window.partitionBy("cell").orderBy("distance")))
    for row in nearest.filter(F.col("place") <= k + 1).collect():
        if row["place"] == k + 1:
            near[row["cell"]] = row["distance"]
    share = min(BLOCK_ROWS, -(-int(count.sum()) // len(pivots)))
    parts = np.maximum(1, -(-count // share)).astype(int)
    first = np.cumsum(parts) - parts

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                products, squares, _ = measured(batch)
                length = np.sqrt(squares)[:, None]
                reached = np.where(near < np.inf, products - length * np.where(near < np.inf, near, 0), -np.inf).max(1)
                most = np.minimum(products + length * radius, length * longest)
                wanted = (most >= reached[:, None] - 1) & (count > 0)
                for cell in np.flatnonzero(wanted.any(0)):
                    part = batch.filter(pa.array(wanted[:, cell]))
                    for block in range(first[cell], first[cell] + parts[cell]):
                        numbers = pa.array(np.full(part.num_rows, block), pa.int32())
                        arrays = [numbers, part.column("vec_id"), part.column("vector"), pa.array([True] * part.num_rows)]
                        yield pa.RecordBatch.from_arrays(arrays, ["block", "vec_id", "vector", "asks"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold the rows of one block, which come first, and pass the queries sent to it by them."""
        held, current = [], None
        for batch in batches:
            block, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            ends = np.flatnonzero((np.diff(block) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip((0, *ends), (*ends, len(block))):
                if start == end:
                    continue
                part = pa.Table.from_batches([batch.slice(start, end - start)])
                if not asks[start]:
                    held = [*held, part] if block[start] == current else [part]
                    current = block[start]
                elif block[start] == current:
                    held = [pa.concat_tables(held).combine_chunks()]
                    yield from _best(part, held[0], k)

    number = F.element_at(F.lit(first.tolist()), F.col("cell") + 1) + F.pmod(
        F.xxhash64("vec_id"), F.element_at(F.lit(parts.tolist()), F.col("cell") + 1)
    )
    sent = placed.filter("asks").select("vec_id", "vector").mapInArrow(
        send, "block int, vec_id long, vector array<double>, asks boolean"
    )
    met = placed.select(number.cast("int").alias("block"), "vec_id", "vector", F.lit(False).alias("asks")).unionByName(sent)
    scored = met.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(
        compare, "query_id long, vec_id long, score long"
    )
    place_of = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.distinct()
        .withColumn("rank", F.row_number().over(place_of))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
