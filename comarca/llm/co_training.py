"""A quality classifier from two views of a document that teach each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from comarca.llm import hashing
from comarca.llm.lineage import cut, sent_along

WORD_BINS = 1 << 17
METADATA_BINS = 64
METADATA = ("lang", "source")
#: How much large weights cost when a view is fitted.
PENALTY = 1e-3
#: What a document counts for whose label is only another view's opinion; most of these are of the plainest kind.
TAUGHT_WEIGHT = 0.1
#: Measured documents that a task learns from; they take about a hundred bytes each.
ROWS_A_TASK = 100_000

_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_STOPS = np.isin(_BYTES, list(b".,;:!?"))
_SYMBOLS = (_BYTES > 32) & (_BYTES < 127) & hashing.NOT_ALPHANUMERIC & ~_CAPITALS & ~_STOPS
_SHARES = (_CAPITALS, _DIGITS, _STOPS, _SYMBOLS, _BYTES == 33, _BYTES == 10)
PAGE_FEATURES = len(_SHARES) + 2


def word_bins(block: hashing.Block) -> tuple[np.ndarray, np.ndarray]:
    """(text, bin) of every distinct word of each text."""
    found = hashing.words(block, hashing.NOT_ALPHANUMERIC, hashing.SMALL)
    both = np.unique(found.text * WORD_BINS + (found.hash % np.uint64(WORD_BINS)).astype(np.int64))
    return both // WORD_BINS, both % WORD_BINS


def page_features(block: hashing.Block, metadata: list[list]) -> np.ndarray:
    """What can be said of a page without reading it: its measures, and its language and source by bins."""
    size, found = np.diff(block.bounds), hashing.words(block)
    words = np.maximum(1, np.bincount(found.text, minlength=len(size)))
    again = (found.text[1:] == found.text[:-1]) & (found.hash[1:] == found.hash[:-1])
    measures = [np.minimum(1.0, hashing.flagged(block, flags[block.data]) / words) for flags in _SHARES]
    measures += [np.bincount(found.text[1:][again], minlength=len(size)) / words, np.minimum(size / words, 30) / 30]
    out = np.zeros((len(size), PAGE_FEATURES + METADATA_BINS * len(metadata)))
    out[:, :PAGE_FEATURES] = np.stack(measures, axis=1)
    for at, column in enumerate(metadata):
        bins = np.array([crc32(str(value).encode()) % METADATA_BINS for value in column], np.int64)
        out[np.arange(len(size)), PAGE_FEATURES + METADATA_BINS * at + bins] = 1
    return out


def weigh(logits: np.ndarray, target: np.ndarray, count: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights (and last a constant) that turn a few columns of logits into chances, by Newton's method.

    Each row stands for ``count`` documents.
    """
    columns = np.column_stack((np.clip(logits, -30, 30), np.ones(len(target))))
    weights = np.zeros(columns.shape[1])
    for _ in range(steps):
        chance = chances(logits, weights)
        slope = columns.T @ (count * (target - chance)) - 0.1 * weights
        bend = (columns * (count * chance * (1 - chance))[:, None]).T @ columns + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max())
    return weights


def chances(logits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.clip(logits, -30, 30) @ weights[:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def telling(counts: np.ndarray, rows: np.ndarray, least: float = 4.0) -> np.ndarray:
    """Which features bad and good rows differ in by ``least`` standard errors; the others would only add noise.

    ``counts`` has, for bad and for good, how many of its ``rows`` have each feature.
    """
    rows = np.maximum(1, rows)
    rates = counts / rows[:, None]
    common = counts.sum(axis=0) / rows.sum()
    error = np.sqrt(common * (1 - common) * (1 / rows).sum())
    return np.abs(rates[0] - rates[1]) > least * np.maximum(error, 1e-12)


class Views(NamedTuple):
    """What each word and each page feature says for a document (last a constant), and how the two are weighed."""

    words: np.ndarray
    page: np.ndarray
    judge: np.ndarray

    def score(self, texts: int, words: tuple[np.ndarray, np.ndarray], pages: np.ndarray) -> np.ndarray:
        text, word = words
        one = np.bincount(text, self.words[word], minlength=texts) + self.words[-1]
        return chances(np.stack((one, pages @ self.page[:-1] + self.page[-1]), axis=1), self.judge)


def _vectors(row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int, size: int) -> pa.Array:
    """Sparse vectors, one for each of ``rows``, as Spark's machine learning stores them."""
    ends = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
    features = pa.ListArray.from_arrays(ends, pa.array(feature, pa.int32()))
    values = pa.ListArray.from_arrays(ends, pa.array(value, pa.float64()))
    kind, sizes = pa.array(np.zeros(rows), pa.int8()), pa.array(np.full(rows, size), pa.int32())
    return pa.StructArray.from_arrays([kind, sizes, features, values], ["type", "size", "indices", "values"])


def _measured(docs: DataFrame) -> DataFrame:
    """The distinct words and the page features of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hashing.blocks(batch.column("text")):
                part = batch.slice(block.first, len(block.bounds) - 1)
                text, word = word_bins(block)
                ends = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
                pages = page_features(block, [part.column(name).to_pylist() for name in METADATA])
                row, feature = np.nonzero(pages)
                page = _vectors(row, feature, pages[row, feature], *pages.shape)
                words = pa.ListArray.from_arrays(ends, pa.array(word, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), words, page], ["doc_id", "words", "page"])

    fields = [docs.schema["doc_id"], StructField("words", ArrayType(IntegerType())), StructField("page", VectorUDT())]
    return docs.select("doc_id", "text", *METADATA).mapInArrow(run, StructType(fields))


def _telling_words(measured: DataFrame, rows: np.ndarray) -> np.ndarray:
    """Which words tell the labelled rows apart; only a count for each word and label reaches the driver."""
    counts = np.zeros((2, WORD_BINS))
    taught = measured.filter("good >= 0 and not held").select("good", F.explode("words").alias("word"))
    seen = taught.groupBy("good", "word").count().toPandas()
    counts[seen["good"], seen["word"]] = seen["count"]
    return np.flatnonzero(telling(counts, rows))


def _with_words(measured: DataFrame, told: np.ndarray) -> DataFrame:
    """``measured`` with a vector of the ``told`` words in place of all words."""
    place = np.full(WORD_BINS, -1)
    place[told] = np.arange(len(told))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            feature = place[words.flatten().to_numpy()]
            row = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))[feature >= 0]
            feature = feature[feature >= 0]
            vectors = _vectors(row, feature, np.ones(len(row)), len(words), max(1, len(told)))
            yield pa.RecordBatch.from_arrays([*batch.select(["good", "held", "page"]).columns, vectors], ["good", "held", "page", "words"])

    fields = [measured.schema[name] for name in ("good", "held", "page")]
    return measured.mapInArrow(run, StructType([*fields, StructField("words", VectorUDT())]))


def co_train(rows: DataFrame, rounds: int = 3, sure: float = 0.99) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit both views on labelled rows (``good`` is 1 or 0) and on rows without a label (-1) that the other view is sure of.

    On the labelled rows that are ``held`` out, each view's logits are
    calibrated, so that being sure means the same for both, and in the end the
    weights of the two views are fitted. For that, these rows are counted by
    their logits, rounded to quarters. Gives the weights of the words, those of
    the page features (each with a constant) and those of the views.
    """
    views, limit = ("words", "page"), float(np.log(sure / (1 - sure)))
    label = F.when((F.col("good") >= 0) & ~F.col("held"), F.col("good").cast("double"))
    weight = F.when(F.col("good") < 0, TAUGHT_WEIGHT).otherwise(1.0)
    rows = rows.withColumns({f"{view}_label": label for view in views} | {"weight": weight})
    for left in reversed(range(rounds)):
        fitted, judged = [], rows
        for view in views:
            learner = LogisticRegression(featuresCol=view, labelCol=f"{view}_label", weightCol="weight", regParam=PENALTY, maxIter=20, tol=1e-4)
            model = learner.fit(rows.filter(F.col(f"{view}_label").isNotNull()).select(view, f"{view}_label", "weight"))
            fitted.append(np.append(model.coefficients.toArray(), model.intercept))
            model.setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("")
            logit = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), vector_to_array("_raw")[1]))
            judged = model.transform(judged).withColumn(f"{view}_logit", logit).drop("_raw")
        rounded = [F.round(F.col(f"{view}_logit") * 4).alias(view) for view in views]
        held = judged.filter("held").groupBy(*rounded, "good").count().toPandas()
        logits, good, count = held[[*views]].to_numpy() / 4, held["good"].to_numpy(), held["count"].to_numpy()
        if not left:
            return *fitted, weigh(logits, good, count)
        for own, (view, other) in enumerate((views, views[::-1])):
            weight, constant = weigh(logits[:, [own]], good, count).tolist()
            total = F.col(f"{view}_logit") * weight + constant
            taught = F.when(total >= limit, 1.0).when(total <= -limit, 0.0)
            label = F.when(F.col("good") < 0, F.coalesce(taught, f"{other}_label")).otherwise(F.col(f"{other}_label"))
            judged = judged.withColumn(f"{other}_label", label)
        rows = judged.drop(*(f"{view}_logit" for view in views))


def classify(docs: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Score every document from 0 (reject) to 1 (keep): the columns of ``docs`` with ``score`` and ``kept``.

    ``labels`` has ``doc_id`` and ``good`` (0 or 1). One view is a document's
    words, the other its metadata and layout. They learn from all documents,
    with and without a label; a fifth of the labels is held out to weigh the
    views. Spark fits them where the documents are, and the driver sees only
    weights and counts. All documents are then scored over their whole texts.

    Null texts count as empty and null metadata as a value of its own; repeated
    rows score alike. Labels without a document are ignored, and of several for
    one document the least counts. Where no good or no bad document is there to
    learn from, nothing can be told and all are kept with score 1. An empty
    table stays empty.
    """
    docs = docs.drop("score", "kept")
    known = labels.filter(F.col("good").isNotNull()).groupBy("doc_id").agg(F.min("good").cast("int").alias("good"))
    good = F.coalesce("good", F.lit(-1)).alias("good")
    held = (F.col("good") >= 0) & (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0)
    joined = _measured(docs).join(sent_along(known), "doc_id", "left").select("doc_id", good, "words", "page")
    measured = cut(joined.select("good", held.alias("held"), "words", "page"))
    sizes = {(row["good"], row["held"]): row["count"] for row in measured.groupBy("good", "held").count().collect()}
    taught = np.array([sizes.get((label, False), 0) for label in (0, 1)])
    if not taught.all():
        return docs.withColumns({"score": F.lit(1.0), "kept": F.lit(True)})
    told = _telling_words(measured, taught)
    rows = cut(_with_words(measured, told)).coalesce(1 + sum(sizes.values()) // ROWS_A_TASK)
    words, page, judge = co_train(rows)
    by_bin = np.zeros(WORD_BINS + 1)
    by_bin[told], by_bin[-1] = words[: len(told)], words[-1]
    views = Views(by_bin, page, judge)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hashing.blocks(batch.column("text")):
                part = batch.slice(block.first, len(block.bounds) - 1)
                page = page_features(block, [part.column(name).to_pylist() for name in METADATA])
                score = views.score(part.num_rows, word_bins(block), page)
                names = [*part.schema.names, "score", "kept"]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array(score >= least_score)], names)

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema.fields)
    return docs.mapInArrow(run, f"{fields}, score double, kept boolean")
