"""Groups of documents whose five-word phrases overlap, found exactly.

Two sets that overlap by the share ``s`` differ in few elements: at most
``(1 - s) / (1 + s)`` of their summed sizes. The universe of phrases is split
into segments by hash. If there are more segments than differences, at least
one segment holds the same phrases in both sets, so equal segments are the only
places to look for partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm import hashing
from comarca.llm.components import components
from comarca.llm.lineage import cut, sent_along

PHRASE_WORDS = 5
#: Overlap as a fraction of whole numbers, so that the limit itself is exact.
LINKED = (4, 5)
#: Phrases in this share of the documents count as common.
COMMON_SHARE = 1 / 1250
#: Phrases that a task counts at once.
COUNTED_PHRASES = 1 << 21
#: Bins of the sketch of a small and of a large set, both powers of two.
SKETCH_BITS = (1 << 10, 1 << 13)
#: Rows of one bucket that are compared with each other at once.
BLOCK_ROWS = 1_000
#: Sets that are compared with one copy of their common partner.
SIDE_BY_SIDE = 64
MOST_COMMON = 1 << 17


def sets_of(block: hashing.Block) -> tuple[np.ndarray, np.ndarray]:
    """(text, phrase hash) of every distinct phrase, in order; a text of fewer words is one phrase."""
    found = hashing.words(block, fold=hashing.SMALL)
    start, phrase = hashing.phrases(found, PHRASE_WORDS)
    text = found.text[start]
    words = np.bincount(found.text, minlength=len(block.bounds) - 1)
    short = np.flatnonzero((words > 0) & (words < PHRASE_WORDS))
    if len(short):
        first = np.searchsorted(found.text, short)
        text = np.concatenate((text, short))
        phrase = np.concatenate((phrase, hashing.Spans(found.hash)(first, first + words[short])))
    order = np.lexsort((phrase, text))
    text, phrase = text[order], phrase[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (phrase[1:] != phrase[:-1])
    return text[new], phrase[new]


def most_differences(size: np.ndarray) -> np.ndarray:
    """In how many phrases a set may differ from any partner of its size or of more."""
    over, under = LINKED
    return (under - over) * (size + size * under // over) // (under + over)


def _grouped(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)


def segment_keys(text: np.ndarray, phrase: np.ndarray, size: np.ndarray, common: np.ndarray) -> tuple:
    """(text, key) such that any two linked sets share a key.

    Sets are compared in the size band of the larger one, so each set has keys
    for its own band and, near its top, for the next. A band has slightly more
    segments than its largest sets can have differences. Common phrases get
    segments of their own, which come last: by cost, a set uses its first
    non-empty segments, and one more of them than it may have differences. A
    set whose phrases fill too few segments also has keys for each segment less
    any one of its phrases, so that a segment bears one difference; where even
    these are too few, its least phrases are keys.
    """
    texts, keys = [], []
    own = np.frexp(np.maximum(size, 1))[1].astype(np.int64)
    need = most_differences(size) + 1
    over, under = LINKED
    is_common = np.isin(phrase, common)
    for band, these in ((own, size > 0), (own + 1, size * under >= (1 << own) * over)):
        picked = these[text]
        t, p = text[picked], phrase[picked]
        top = (1 << band[t]).astype(np.uint64)
        segments = top * np.uint64(27) // np.uint64(100) + np.uint64(2)
        segment = hashing.mix(p + np.uint64(0x51ED)) % segments + np.where(is_common[picked], segments, 0).astype(np.uint64)
        order = np.lexsort((segment, t))
        t, p, segment = t[order], p[order], segment[order]
        first = _grouped(t.astype(np.uint64) << np.uint64(32) | segment)
        if not len(first):
            continue
        owner = t[first]
        place = np.arange(len(first)) - np.searchsorted(owner, owner)
        label = hashing.mix(segment[first] << np.uint64(8) | band[owner].astype(np.uint64))
        content = np.add.reduceat(hashing.mix(p), first)
        wanted = place < need[owner]
        texts.append(owner[wanted])
        keys.append(hashing.mix(content[wanted] ^ label[wanted]))

        filled = np.bincount(owner, minlength=len(size))
        few = these & (filled < need)
        if few.any():
            held = np.diff(np.append(first, len(p)))
            which = np.repeat(np.arange(len(first)), held)
            mine, whole = few[t] & (held[which] > 1), few[owner]
            less = content[which[mine]] - hashing.mix(p[mine])
            texts += [t[mine], owner[whole]]
            keys += [hashing.mix(x ^ np.uint64(1)) for x in (less ^ label[which[mine]], content[whole] ^ label[whole])]
            bears = filled + np.bincount(owner[held > 1], minlength=len(size))
            for one in np.flatnonzero(few & (bears < need)):
                at = np.searchsorted(text, one)
                least = phrase[at : at + size[one] + size[one] * -over // under + 1]
                texts.append(np.full(len(least), one))
                keys.append(hashing.mix(least ^ np.uint64(2)))
    return (np.concatenate(texts), np.concatenate(keys)) if texts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _set_names(text: np.ndarray, phrase: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have the same."""
    total = np.zeros(len(size), np.uint64)
    first = _grouped(text)
    if len(first):
        total[text[first]] = np.add.reduceat(hashing.mix(phrase ^ np.uint64(0xABCD)), first)
    return hashing.mix(total + size.astype(np.uint64)).view(np.int64)


def _over_blocks(texts: DataFrame, make, schema: str) -> DataFrame:
    """Rows that ``make(columns but the last, text, phrase, size)`` gives for the sets of each block of texts."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hashing.blocks(batch.column(batch.num_columns - 1)):
                text, phrase = sets_of(block)
                size = np.bincount(text, minlength=len(block.bounds) - 1)
                part = batch.slice(block.first, len(size)).columns[:-1]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in make(part, text, phrase, size)], names)

    return texts.mapInArrow(run, schema)


def _frequent(phrases: list[np.ndarray], texts: int) -> pa.RecordBatch:
    """Those of the distinct phrases of some texts that a common share of them has, with their number."""
    least = math.ceil(max(2, COMMON_SHARE * texts))
    phrase = np.concatenate(phrases)
    phrase.sort()  # in place, as this is the most that a task holds
    first = phrase[: max(0, len(phrase) - least + 1)]
    often = np.unique(first[first == phrase[least - 1 :]])
    count = np.searchsorted(phrase, often, "right") - np.searchsorted(phrase, often)
    return pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(count)], ["phrase", "count"])


def common_phrases(docs: DataFrame) -> np.ndarray:
    """Phrases that many documents share. They steer the cost of the join, never its result.

    Every document is counted, in stretches that fit into memory. What is rare
    in a stretch is left out of its count, so the sums fall short by less than
    the common share (or by one a stretch, if these are short): no rare phrase
    is found, and each that is in twice that share of all documents is.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = [], 0
        for batch in batches:
            for block in hashing.blocks(batch.column(0)):
                held.append(sets_of(block)[1])
                texts += len(block.bounds) - 1
                if sum(map(len, held)) >= COUNTED_PHRASES:
                    yield _frequent(held, texts)
                    held, texts = [], 0
        if held:
            yield _frequent(held, texts)

    counted = docs.select("text").mapInArrow(run, "phrase long, count long").groupBy("phrase").agg(F.sum("count").alias("count"))
    often = counted.filter(F.col("count") >= max(2.0, COMMON_SHARE * docs.count()))
    rows = often.orderBy(F.desc("count"), "phrase").limit(MOST_COMMON).select("phrase").toPandas()
    return rows["phrase"].to_numpy(np.int64).view(np.uint64)


def _keys(docs: DataFrame, common: np.ndarray) -> DataFrame:
    def make(_, text, phrase, size):
        names = _set_names(text, phrase, size)
        owner, key = segment_keys(text, phrase, size, common)
        return [names[owner], key.view(np.int64)]

    return _over_blocks(docs.select("text"), make, "node long, key long")


def _not_ruled_out(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs (``high``, ``low``) whose sketches leave room for a link, the closest of each ``high``."""
    over, under = LINKED

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.array(batch.column(i).to_pylist(), object) for i in (3, 4))
            width = np.minimum(_lengths(one), _lengths(other))
            apart = np.zeros(len(width), np.int64)
            for narrow in np.unique(width):
                at = width == narrow
                apart[at] = np.bitwise_count(_folded(one[at], narrow) ^ _folded(other[at], narrow)).sum(1, dtype=np.int64)
            possible = apart <= batch.column(2).to_numpy() * (under - over) // (under + over)
            kept = pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(apart)], ["high", "low", "apart"])
            yield kept.filter(pa.array(possible))

    low, high = (sets.select(F.col("node").alias(x), F.col("size").alias(f"_{x}"), F.col("sketch").alias(f"{x}_sketch")) for x in ("low", "high"))
    return (
        pairs.join(low, "low")
        .join(high, "high")
        .select("high", "low", F.col("_low") + F.col("_high"), "low_sketch", "high_sketch")
        .mapInArrow(check, "high long, low long, apart long")
        .groupBy("high")
        .agg(F.min(F.struct("apart", "low"))["low"].alias("low"))
    )


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (``high``, ``low``) whose sets overlap enough.

    The text of a ``low`` travels once with every few of its ``high`` ones, so
    each text is shuffled about once and a crowded group is spread over tasks.
    Texts compress; the hashes of their phrases would not.
    """
    over, under = LINKED
    parts = pairs.groupBy("low").agg(F.ceil(F.count("*") / SIDE_BY_SIDE).alias("_parts"))
    placed = pairs.join(parts, "low").withColumn("meeting", F.xxhash64("low", F.pmod(F.xxhash64("high"), F.col("_parts"))))
    lows = placed.select(F.col("low").alias("node"), "meeting", F.lit(False).alias("is_high")).distinct()
    both = lows.unionByName(placed.select(F.col("high").alias("node"), "meeting", F.lit(True).alias("is_high")))
    bearers = cut(both.join(sets.select("node", "doc_id"), "node"))
    texts = docs.select("doc_id", "text").join(sent_along(bearers), "doc_id").select("meeting", "is_high", "node", "text")

    texts = texts.repartition("meeting").sortWithinPartitions("meeting", "is_high")

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, low, one = None, None, None
        for batch in batches:
            linked = []
            for block in hashing.blocks(batch.column("text")):
                text, phrase = sets_of(block)
                size = np.bincount(text, minlength=len(block.bounds) - 1)
                part = batch.slice(block.first, len(size)).columns[:-1]
                rows = zip(*(column.to_pylist() for column in part), _set_names(text, phrase, size).tolist(), np.cumsum(size), size, strict=True)
                for meeting, is_high, node, name, end, n in rows:
                    if name != node:  # another text with the same doc_id
                        continue
                    other = phrase[end - n : end]
                    if not is_high:
                        at, low, one = meeting, node, other.copy()
                    elif meeting == at:
                        both = len(np.intersect1d(one, other, assume_unique=True))
                        if both * under >= (len(one) + n - both) * over:
                            linked.append((node, low))
            high_low = np.array(linked, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(high_low[:, 0]), pa.array(high_low[:, 1])], ["high", "low"])

    return texts.mapInArrow(check, "high long, low long")


def _sketches(text: np.ndarray, phrase: np.ndarray, size: np.ndarray) -> list[bytes]:
    """For each set, whether each of its bins holds an odd number of its phrases.

    Two sets differ in one phrase at least for every bin that differs. Large
    sets have more bins, as nearly all sets would look alike in a few.
    """
    bits = np.clip(1 << np.frexp(size)[1].astype(np.int64), *SKETCH_BITS)
    ends = np.cumsum(bits)
    bins = (hashing.mix(phrase ^ np.uint64(0x5E7)) % bits[text].astype(np.uint64)).astype(np.int64)
    odd = np.bincount((ends - bits)[text] + bins, minlength=int(bits.sum())) & 1
    held = np.packbits(odd.astype(np.uint8)).tobytes()
    return [held[(end - n) // 8 : end // 8] for end, n in zip(ends.tolist(), bits.tolist(), strict=True)]


def _lengths(sketches: np.ndarray) -> np.ndarray:
    return np.fromiter(map(len, sketches), np.int64, len(sketches))


def _folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches as they would be with only ``width`` bytes of bins, one a row."""
    out, length = np.zeros((len(sketches), width // 8), np.uint64), _lengths(sketches)
    for one in np.unique(length):
        at = length == one
        whole = np.frombuffer(b"".join(sketches[at]), np.uint64).reshape(-1, one // width, width // 8)
        out[at] = np.bitwise_xor.reduce(whole, axis=1)
    return out


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables that never part equal values."""
    left = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = table if left is None else pa.concat_tables([left, table])
            bucket = table.column(0).to_numpy()
            last = int(np.searchsorted(bucket, bucket[-1]))
            yield table.slice(0, last)
            left = table.slice(last)
    if left is not None:
        yield left


def _possible_pairs(
    node: np.ndarray, component: np.ndarray, size: np.ndarray, sketch: np.ndarray, every: bool
) -> Iterator[np.ndarray]:
    over, under = LINKED
    step = max(1, (1 << 22) // sketch.size)
    for at in range(0, len(node), step):
        here = slice(at, at + step)
        apart = np.bitwise_count(sketch[here, None] ^ sketch[None]).sum(-1, dtype=np.int64)
        most = (size[here, None] + size[None]) * (under - over) // (under + over)
        possible = (apart <= most) & (component[here, None] != component[None])
        if every:
            one, other = np.nonzero(possible)
            yield np.stack((node[here][one], node[other]))
        else:
            nearest = np.where(possible, apart, SKETCH_BITS[1] + 1).argmin(1)
            one = np.flatnonzero(possible.any(1))
            yield np.stack((node[here][one], node[nearest[one]]))


def _across_components(shared: DataFrame, sets: DataFrame, tied: DataFrame, every: bool) -> DataFrame:
    """Pairs (``high``, ``low``) in one bucket but not yet in one component that their sketches do not rule out.

    Gives every such pair, or only each node's closest partner in each bucket.
    A large bucket is cut into blocks and each pair of blocks compared apart,
    so a task never holds more than two blocks of one bucket.
    """
    rows = shared.join(sent_along(tied), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = (
        rows.groupBy("key")
        .agg(F.min("component").alias("_a"), F.max("component").alias("_b"), F.count("*").alias("_rows"))
        .filter("_a < _b")
        .select("key", F.ceil(F.col("_rows") / BLOCK_ROWS).alias("_blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    placed = (
        rows.join(mixed, "key")
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .select(
            F.xxhash64("key", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("bucket"), "node", "component"
        )
        .join(sets.select("node", "size", "sketch"), "node")
        .select("bucket", "node", "component", "size", "sketch")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            bucket, *columns = (table.column(i).to_numpy() for i in range(4))
            sketch = np.array(table.column(4).to_pylist(), object)
            first = _grouped(bucket)
            if not len(first):
                continue
            width = np.repeat(np.minimum.reduceat(_lengths(sketch), first), np.diff(first, append=len(bucket)))
            found = []
            for narrow in np.unique(width):
                at = width == narrow
                rows = [*(column[at] for column in columns), _folded(sketch[at], narrow)]
                bounds = [*_grouped(bucket[at]).tolist(), int(at.sum())]
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    found += _possible_pairs(*(column[a:b] for column in rows), every=every)
            if found:
                low, high = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["high", "low"])

    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "high long, low long").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    Small letters and blank-separated words; a document's set holds its distinct
    five-word phrases, or all its words as one where they are fewer. Documents
    are linked where their sets share four fifths of their union.
    ``component_id`` is the least ``doc_id`` that links lead to. Documents with
    equal sets count as one throughout, however many they are.

    Of buckets with the same sets, one is looked at. Every set is first compared
    with the closest of its buckets' least sets, then with its closest partner
    in each bucket, and links found so far spare all further pairs within a
    component. What remains between components is compared in full, each pair
    once, so no link that would join two groups is missed. Hashes have 64 bits.

    A null or empty text has size 0 and is a group of its own. Repeated rows
    come back as often as they occur, rows without an id in groups of their
    text. An empty table stays empty; other columns are ignored.
    """
    common = common_phrases(docs)

    def name(columns, text, phrase, size):
        return [columns[0], size, _set_names(text, phrase, size), _sketches(text, phrase, size)]

    named = cut(_over_blocks(docs.select("doc_id", "text"), name, "doc_id long, n_shingles long, node long, sketch binary"))
    sets = cut(
        named.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")
        )
    )
    bucket = Window.partitionBy("key")
    shared = cut(
        _keys(docs, common)
        .select("key", "node", F.min("node").over(bucket).alias("least"), F.max("node").over(bucket).alias("_most"))
        .filter("least < _most")
        .select("key", "node", "least")
        .distinct()
    )
    members = shared.groupBy("key").agg(
        F.bit_xor(F.xxhash64("node")).alias("_names"), F.count("*").alias("_rows"), F.first("least").alias("_least")
    )
    shared = cut(shared.join(members.groupBy("_names", "_rows", "_least").agg(F.min("key").alias("key")), "key", "left_semi"))
    pairs = shared.filter("node > least").select(F.col("node").alias("high"), F.col("least").alias("low")).distinct()
    links, tied, seen = None, None, None
    for every in (None, False, True):
        if every is not None:
            pairs = cut(_across_components(shared, sets, tied, every).join(seen, ["high", "low"], "left_anti"))
            seen = seen.unionByName(pairs)
        else:
            seen = pairs = cut(_not_ruled_out(pairs, sets))
        found = _verified(pairs, docs, sets)
        links = cut(found if links is None else found.unionByName(links))
        tied = components(links)
    groups = sets.select("node", F.col("doc_id").alias("_least")).join(tied, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = groups.groupBy("component").agg(F.min("_least").alias("component_id"))
    groups = groups.join(first, "component").select("node", "component_id")
    alone = F.col("n_shingles") == 0
    return (
        named.join(groups, "node")
        .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )
