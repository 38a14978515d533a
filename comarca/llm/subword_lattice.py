"""The likelihood of documents under a model of words and of the pieces that words are spelled with.

A word can be cut into pieces of an existing vocabulary in many ways. Its
probability is the sum over all of them, which one forward pass over its bytes
gives: each place adds up the ways to reach it. The vocabulary ranks its
pieces, and a piece's weight follows from its rank. Single bytes are pieces
too, so every word can be spelled.

Words seen in the training documents have one more way: as a whole, by how
often they occur there. What is taken off their counts goes to spelling, so the
probabilities of all words and of a document's end add up to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm import hashing
from comarca.llm.lineage import cut

BLOCK_BYTES = 2 << 20
LATTICE_BYTES = 1 << 18
#: A word with this share of all words travels with the job; there cannot be more than 100,000 of them.
FREQUENT = 1e-5
WORD_START = "▁"


class Pieces:
    """Logarithms of the weights of pieces, by the hash of their bytes."""

    def __init__(self, weights: dict[bytes, float]):
        self.lengths = np.array(sorted({len(piece) for piece in weights}), np.int64)
        data = np.frombuffer(b"".join(weights), np.uint8)
        end = np.cumsum([len(piece) for piece in weights])
        hashes = hashing.byte_spans(data)(np.concatenate(([0], end[:-1])), end)
        order = np.argsort(hashes)
        self.hashes, self.weights = hashes[order], np.log(np.array(list(weights.values())))[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Their logarithms; minus infinity for what is no piece."""
        out = np.full(hashes.shape, -np.inf)
        likely = self.maybe[hashes >> np.uint64(44)]
        asked = hashes[likely]
        at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        out[likely] = np.where(self.hashes[at] == asked, self.weights[at], -np.inf)
        return out


class Vocabulary(NamedTuple):
    """Pieces that begin a word, pieces that go on with it, and the weight of a beginning without any letter."""

    first: Pieces
    later: Pieces
    bare: float


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model, weighted by the inverse of their rank (Zipf's law); bytes rank last."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = [i for i in ids if WORD_START not in model.id_to_piece(i)[1:]]
    ids.sort(key=lambda i: (model.is_byte(i), -model.get_score(i)))
    total = sum(1 / rank for rank in range(1, len(ids) + 1))
    first, later = {}, {}
    for rank, i in enumerate(ids, 1):
        piece, weight = model.id_to_piece(i), 1 / rank / total
        if model.is_byte(i):
            byte = bytes([int(piece[3:5], 16)])
            later[byte] = later.get(byte, 0) + weight
        elif piece.startswith(WORD_START):
            first[piece[1:].encode()] = weight
        else:
            later[piece.encode()] = later.get(piece.encode(), 0) + weight
    return Vocabulary(Pieces({k: v for k, v in first.items() if k}), Pieces(later), float(np.log(first[b""])))


def spellings(block: hashing.Block, vocabulary: Vocabulary) -> np.ndarray:
    """Natural logarithm of the summed weight of all ways to spell each text of a block, taken as one word."""
    first, later, bare = vocabulary
    order = np.argsort(-np.diff(block.bounds), kind="stable")
    start, size = block.bounds[:-1][order], np.diff(block.bounds)[order]
    span = hashing.byte_spans(block.data)
    node = start + order  # a word has one place more than bytes
    reached = np.full(len(block.data) + len(order), -np.inf)
    reached[node] = bare
    for at in range(1, int(size.max(initial=0)) + 1):
        active = int(np.searchsorted(-size, -at, "right"))
        here, end = node[:active, None] + at, start[:active, None] + at
        lengths = later.lengths[later.lengths <= at]
        ways = reached[here - lengths] + later(span(end - lengths, end))
        if at in first.lengths:
            ways = np.concatenate([ways, first(span(end - at, end))], axis=1)
        most = ways.max(axis=1)
        reached[here[:, 0]] = most + np.log(np.exp(ways - most[:, None]).sum(axis=1))
    out = np.empty(len(order))
    out[order] = reached[node + size]
    return out


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block, with their places in training documents and in all."""
    for batch in batches:
        training = batch.column("training").to_numpy(zero_copy_only=False)
        for block in hashing.blocks(batch.column("text"), BLOCK_BYTES):
            found = hashing.words(block, fold=hashing.SMALL)
            if not len(found.hash):
                continue
            order = np.argsort(found.hash)
            value = found.hash[order]
            first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
            seen = training[block.first + found.text[order]]
            columns = [
                hashing.stretches(hashing.SMALL[block.data], found.start[order[first]], found.end[order[first]]),
                pa.array(np.add.reduceat(seen, first, dtype=np.int64)),
                pa.array(np.diff(np.append(first, len(value)))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["word", "seen", "places"])


def word_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every distinct word by its hash: places in training documents, places in all, and its spelling's probability."""

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hashing.blocks(batch.column("word"), LATTICE_BYTES):
                rows = batch.slice(block.first, len(block.bounds) - 1)
                hashes = hashing.byte_spans(block.data)(block.bounds[:-1], block.bounds[1:])
                columns = [pa.array(hashes.view(np.int64)), rows.column("seen"), rows.column("places"), pa.array(spellings(block, vocabulary))]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "seen", "places", "spelling"])

    words = documents.select("training", "text").mapInArrow(count_words, "word string, seen long, places long")
    words = words.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("places").alias("places"))
    return words.mapInArrow(spell, "hash long, seen long, places long, spelling double")


class Totals(NamedTuple):
    """What the model knows of the training documents as a whole."""

    documents: int
    words: int
    distinct: int
    once: int
    twice: int

    @property
    def tokens(self) -> int:
        """Words and document ends."""
        return self.words + self.documents

    @property
    def discount(self) -> float:
        """How much is taken off each word's count; it follows from how many words are seen once and twice."""
        return self.once / (self.once + 2 * self.twice) if self.once else 0.5

    def base(self, seen: Column | int) -> Column:
        known = self.distinct + (self.documents > 0)
        return F.log10((F.lit(seen) + 0.5) / (self.tokens + 0.5 * (known + 1)))

    def word(self, seen: Column, spelling: Column) -> Column:
        """One word and one document are added to those seen, so that nothing is impossible."""
        whole = F.greatest(seen - self.discount, F.lit(0.0))
        return F.log10((whole + (self.discount * self.distinct + 1) * F.exp(spelling)) / (self.tokens + 2))

    def end(self) -> float:
        return float(np.log10((self.documents + 1) / (self.tokens + 2)))


def likelihood(documents: DataFrame, vocabulary_path: str, training: Column) -> DataFrame:
    """log10 probability of every document's text, as ``score``; the model learns from rows where ``training`` holds.

    Words are what stands between blanks, A-Z as small letters; each text has one end. ``base_score`` is that of
    smoothed word counts alone, ``n_tokens`` and ``n_known`` count words and the end, all and those seen in training.
    A null or empty text is an end alone. Every row is a document, repeated ones and those without ``doc_id`` too.
    Without any training document, spelling alone decides. Other columns are ignored; no rows give no rows.
    """
    rows = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"), F.monotonically_increasing_id().alias("row"))
    words = cut(word_table(rows, read_vocabulary(vocabulary_path)))
    counted = words.where("seen > 0").agg(F.sum("seen"), F.count("*"), F.count_if(F.col("seen") == 1), F.count_if(F.col("seen") == 2)).first()
    totals = Totals(rows.where("training").count(), *(n or 0 for n in counted))
    known = words.select(
        "hash",
        "places",
        (F.col("seen") > 0).cast("long").alias("known"),
        totals.base(F.col("seen")).alias("base"),
        totals.word(F.col("seen"), F.col("spelling")).alias("score"),
    )
    every = known.agg(F.sum("places")).first()[0] or 0
    frequent = known.where(F.col("places") >= max(2.0, FREQUENT * every)).drop("places").toPandas().sort_values("hash")
    columns = [frequent[name].to_numpy() for name in ("hash", "known", "base", "score")]

    heads = "struct<doc_id: {}, training: int, tokens: long, known: long, base: double, score: double>".format(dict(rows.dtypes)["doc_id"])
    read = rows.mapInArrow(reader(*columns), f"row long, hash long, head {heads}")
    part = lambda name: F.coalesce(F.col(f"head.{name}"), F.col(name), F.lit(0))
    summed = (
        read.join(known.drop("places"), "hash", "left")
        .select("row", "head.doc_id", "head.training", "head.tokens", *(part(name).alias(name) for name in ("known", "base", "score")))
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("training").alias("training"), *(F.sum(name).alias(name) for name in ("tokens", "known", "base", "score")))
    )
    return summed.select(
        "doc_id",
        (F.col("training") == 0).alias("held_out"),
        (F.col("tokens") + 1).alias("n_tokens"),
        (F.col("known") + int(totals.documents > 0)).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + totals.base(totals.documents)).alias("base_score"),
        (F.col("score") + totals.end()).alias("score"),
    )


def reader(hashes: np.ndarray, known: np.ndarray, base: np.ndarray, score: np.ndarray):
    """Sums up the frequent words of each document as its head; each other word is a row, to be looked up."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row").to_numpy()
            head_type = pa.struct(
                [("doc_id", batch.column("doc_id").type), ("training", pa.int32()), ("tokens", pa.int64())]
                + [("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())]
            )
            for block in hashing.blocks(batch.column("text"), BLOCK_BYTES):
                found = hashing.words(block, fold=hashing.SMALL)
                count, own = len(block.bounds) - 1, slice(block.first, block.first + len(block.bounds) - 1)
                asked = found.hash.view(np.int64)
                at = np.minimum(np.searchsorted(hashes, asked), max(0, len(hashes) - 1))
                frequent = hashes[at] == asked if len(hashes) else np.zeros(len(asked), bool)
                sums = [np.bincount(found.text[frequent], values[at[frequent]], count) for values in (known, base, score)]
                heads = [
                    batch.column("doc_id").slice(block.first, count),
                    batch.column("training").slice(block.first, count).cast(pa.int32()),
                    pa.array(np.bincount(found.text, minlength=count)),
                    pa.array(sums[0].astype(np.int64)),
                    *(pa.array(values.astype(np.float64)) for values in sums[1:]),
                ]
                # A head's hash is no word's, but spreads the heads over all tasks.
                spread = hashing.mix(row[own].astype(np.uint64) + np.uint64(1)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(row[own]), pa.array(spread), pa.StructArray.from_arrays(heads, fields=list(head_type))], ["row", "hash", "head"])
                rare = ~frequent
                columns = [pa.array(row[own][found.text[rare]]), pa.array(asked[rare]), pa.nulls(int(rare.sum()), head_type)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "hash", "head"])

    return read
