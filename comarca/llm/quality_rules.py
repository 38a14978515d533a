"""Document quality from word statistics and from lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm import hashing
from comarca.llm.lineage import cut

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
PHRASE_WORDS = 5

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64()), ("repeated", pa.int64())]))


def _earlier(*keys: np.ndarray) -> np.ndarray:
    """Which rows equal an earlier one in all keys."""
    order = np.lexsort(keys[::-1])
    same = np.zeros(len(order), bool)
    same[order[1:]] = np.all([key[order[1:]] == key[order[:-1]] for key in keys], axis=0)
    return same


def _repeated_words(found: hashing.Words) -> np.ndarray:
    """Which words stand in a phrase that their text has twice or more."""
    start, phrase = hashing.phrases(found, PHRASE_WORDS)
    text = found.text[start]
    order = np.lexsort((phrase, text))
    equal = (text[order[1:]] == text[order[:-1]]) & (phrase[order[1:]] == phrase[order[:-1]])
    again = np.zeros(len(order), bool)
    again[order[1:]] |= equal
    again[order[:-1]] |= equal
    steps = np.zeros(len(found.text) + 1, np.int64)
    np.add.at(steps, start[again], 1)
    np.add.at(steps, start[again] + PHRASE_WORDS, -1)
    return np.cumsum(steps[:-1]) > 0


def measure_block(block: hashing.Block) -> tuple[dict[str, np.ndarray], pa.ListArray]:
    """The measures of every text of a block, and the distinct normalised lines of each.

    With each line come the words of all its occurrences in the text, and how
    many of them stand in a repeated phrase.
    """
    texts = len(block.bounds) - 1
    found = hashing.words(block)
    repeated = _repeated_words(found)
    out = {
        "n_words": np.bincount(found.text, minlength=texts),
        "word_chars": hashing.flagged(block, ~hashing.BLANKS[block.data] & (block.data & 0xC0 != 0x80)),
        "n_symbols": hashing.flagged(block, SYMBOLS[block.data]),
        "n_repeat_words": np.bincount(found.text[repeated], minlength=texts),
    }

    edge = np.zeros(len(block.data) + 1, bool)
    edge[block.bounds] = True
    feed = np.concatenate((block.data == 0x0A, [False]))
    start = np.flatnonzero(edge | np.concatenate(([False], feed[:-1])))
    line = np.searchsorted(start, found.start, "right") - 1
    filled, first, words = np.unique(line, return_index=True, return_counts=True)
    start = start[filled]
    stops = np.flatnonzero(feed | edge)
    end = stops[np.searchsorted(stops, start + 1)] if len(start) else start
    text = found.text[first]
    again = _earlier(text, hashing.byte_spans(block.data)(start, end))
    out["n_dup_lines"] = np.bincount(text[again], minlength=texts)

    small = hashing.byte_spans(hashing.SMALL[block.data])(found.start, found.end)
    normal = hashing.Spans(small)(first, first + words)
    order = np.lexsort((normal, text))
    new = np.flatnonzero(~_earlier(text[order], normal[order]))
    bounds = np.searchsorted(text[order][new], np.arange(texts + 1))
    lines = [pa.array(normal[order][new].view(np.int64))]
    if len(new):
        of_line = words, np.add.reduceat(repeated.astype(np.int64), first)
        lines += [pa.array(np.add.reduceat(count[order], new), pa.int64()) for count in of_line]
    else:
        lines += [pa.array([], pa.int64())] * 2
    return out, pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(lines, fields=list(_LINES.value_type))
    )


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Word statistics of every whole text, with a hash and the lines to count across documents.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in five-word phrases that occur twice or more) to
    the ``keep`` columns; ``_text`` is a hash of the text and ``_lines`` has its
    distinct lines, in small letters and with single blanks, as hashes.
    """
    kept = docs.select(*keep, F.xxhash64("text").alias("_text"), "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hashing.blocks(batch.column(batch.num_columns - 1)):
                found, lines = measure_block(block)
                part = batch.slice(block.first, len(block.bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(found[name], pa.int64()) for name in _MEASURES), lines],
                    [*part.schema.names[:-1], *_MEASURES, "_lines"],
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    measures = ", ".join(f"{name} long" for name in _MEASURES)
    return kept.mapInArrow(run, f"{fields}, {measures}, _lines array<struct<line: long, words: long, repeated: long>>")


def shared_line_rules(
    docs: DataFrame,
    host: str = "source",
    least_documents: int = 10,
    least_left: float = 0.3,
    least_words: int = 10,
    most_repeated: float = 0.2,
) -> DataFrame:
    """Judge documents by the same rules as they are and without the lines that their host repeats.

    A line (small letters, single blanks) is boilerplate where more than
    ``least_documents`` different texts of a host have it, however large the
    host is; equal texts count once, so copies do not make each other's lines
    boilerplate. It is taken off every document of the host, as often as it
    stands there. A document is kept if, both before and after, it has
    ``least_words`` words and no more than ``most_repeated`` of them in phrases
    that it repeats, and if ``least_left`` of its words are left.

    Null and empty texts have no words and are not kept. A null host is a host
    like any other. Repeated rows are judged each for itself; an empty table
    stays empty. Returns ``doc_id``, the measures of ``measure``,
    ``boilerplate_words``, ``base_failed`` and ``kept``.
    """
    rows = docs.select("doc_id", F.col(host).alias("_host"), "text")
    measured = cut(measure(rows, ["doc_id", "_host"]).withColumn("_row", F.monotonically_increasing_id()))
    lines = measured.select("_row", "_host", "_text", F.inline("_lines"))
    boilerplate = (
        lines.groupBy("_host", "line")
        .agg(F.countDistinct("_text").alias("_having"))
        .filter(F.col("_having") > least_documents)
        .select(F.col("_host").alias("_at"), F.col("line").alias("_line"))
    )
    removed = (
        lines.join(boilerplate, (F.col("line") == F.col("_line")) & F.col("_host").eqNullSafe(F.col("_at")), "left_semi")
        .groupBy("_row")
        .agg(F.sum("words").alias("boilerplate_words"), F.sum("repeated").alias("_repeated"))
    )

    def failed(words: Column, repeated: Column) -> Column:
        return (words < least_words) | (repeated > most_repeated * words)

    left = F.col("n_words") - F.col("boilerplate_words")
    left_failed = failed(left, F.col("n_repeat_words") - F.col("_repeated"))
    return (
        measured.join(removed, "_row", "left")
        .fillna(0, ["boilerplate_words", "_repeated"])
        .withColumn("base_failed", failed(F.col("n_words"), F.col("n_repeat_words")))
        .withColumn("kept", ~F.col("base_failed") & ~left_failed & (left >= least_left * F.col("n_words")))
        .select("doc_id", *_MEASURES, "boilerplate_words", "base_failed", "kept")
    )
