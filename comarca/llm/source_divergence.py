"""How far the sources of one language differ in the words that they use.

Every source gives each kept term a smoothed share, in whole billionths. Two
sources differ by the sum over all kept terms of (p - q)² / q, rounded down
term by term. Most terms are absent from most sources, where the share is the
same for all of them. So the sum begins with "absent from both" for every term
and is then corrected: once for each source and share, and once for terms that
both sources use.

The last correction comes from a tree. A term's sources, in order and with
their shares, are a path; paths that begin alike share nodes, and a node knows
how many terms pass through it. Each node is compared once with every node
above it, however many terms they have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm import hashing
from comarca.llm.lineage import cut

WHOLE = 1_000_000_000
#: Bytes that end a term once A-Z are small: ASCII other than a-z.
SEPARATORS = np.array([b < 0x80 and not 97 <= b <= 122 for b in range(256)])
BLOCK_BYTES = 3 << 20
PAIRS_AT_ONCE = 1 << 20
#: So many sources at most are sent to every task; more are joined by their language.
MOST_SENT = 200_000


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each language and source with their places and documents, block by block.

    Each source also gives a row without a term, so that those without any word are known too.
    """
    names = ["lang", "term", "source", "places", "documents"]
    for batch in batches:
        lang, source, text = (batch.column(name) for name in ("lang", "source", "text"))
        known: dict[tuple, int] = {}
        group = np.array([known.setdefault(pair, len(known)) for pair in zip(lang.to_pylist(), source.to_pylist(), strict=True)], np.uint64)
        none = pa.array([0] * len(known), pa.int64())
        every = [pa.array([pair[i] for pair in known], pa.string()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([every[0], pa.nulls(len(known), pa.string()), every[1], none, none], names)
        for block in hashing.blocks(text, BLOCK_BYTES):
            found = hashing.words(block, SEPARATORS, hashing.SMALL)
            if not len(found.hash):
                continue
            row = block.first + found.text
            key = hashing.mix(found.hash + hashing.mix(group[row] + np.uint64(1)))
            order = np.argsort(key, kind="stable")
            key, row = key[order], row[order]
            begins = np.concatenate(([True], key[1:] != key[:-1]))
            other = np.concatenate(([True], row[1:] != row[:-1])) | begins
            first = np.flatnonzero(begins)
            places = np.diff(np.append(first, len(key)))
            documents = np.add.reduceat(other, first, dtype=np.int64)
            # Rows of one source one after another compress well when they are shuffled.
            by_group = np.argsort(group[row[first]], kind="stable")
            shown = order[first][by_group]
            columns = [
                lang.take(pa.array(row[first][by_group])),
                hashing.stretches(hashing.SMALL[block.data], found.start[shown], found.end[shown]),
                source.take(pa.array(row[first][by_group])),
                pa.array(places[by_group]),
                pa.array(documents[by_group]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)


def term_rows(documents: DataFrame, least_documents: int) -> DataFrame:
    """Terms in enough documents of their language, with their places in each source that has them, by source.

    A row without a term lists all sources of its language.
    """
    plain = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")), "text")
    found = plain.mapInArrow(count_terms, "lang string, term string, source string, places long, documents long")
    found = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("places").alias("places"), F.sum("documents").alias("documents"))
    rows = found.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"),
        F.sum("places").alias("places"),
        F.array_sort(F.collect_list(F.struct("source", "places"))).alias("sources"),
    )
    return rows.where((F.col("documents") >= least_documents) | F.col("term").isNull())


def share(places: Column, size: Column) -> Column:
    """1 + floor(WHOLE * (places + 1) / size), for any number of places."""
    return F.lit(1) + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (places + 1).cast("decimal(20,0)"), size.cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shared_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources have in common, from sorted paths.

    The paths of a batch make up one tree. Corrections add up, so it does no harm that a node goes on in the next one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        items, lengths = batch.column("path").flatten(), np.diff(batch.column("path").offsets.to_numpy())
        p, absent = (items.field(name).to_numpy() for name in ("p", "absent"))
        lang, source = batch.column("lang").dictionary_encode(), items.field("source").dictionary_encode()
        lang_of_row, source_code = (coded.indices.to_numpy().astype(np.int64) for coded in (lang, source))
        start = np.cumsum(lengths) - lengths
        row = np.repeat(np.arange(len(lengths)), lengths)
        depth = np.arange(len(row)) - start[row]
        above = np.maximum(row - 1, 0)
        before = np.minimum(start[above] + depth, len(row) - 1)
        same = (row > 0) & (depth < lengths[above]) & (lang_of_row[row] == lang_of_row[above])
        same &= (source_code == source_code[before]) & (p == p[before])
        begins = depth >= np.minimum.reduceat(np.where(same, lengths[row], depth), start)[row]

        # Along one depth, a node lasts until the next one begins.
        order = np.argsort(depth, kind="stable")
        first = np.flatnonzero(begins[order])
        terms = np.add.reduceat(batch.column("terms").to_numpy()[row[order]], first)
        node = order[first]
        done = np.cumsum(depth[node])
        for low in range(0, int(done[-1]) + 1, PAIRS_AT_ONCE):
            part = slice(*np.searchsorted(done, [low, low + PAIRS_AT_ONCE], "left"))
            many = depth[node[part]]
            if not many.sum():
                continue
            a = np.repeat(node[part], many)
            b = a - 1 - (np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many))
            weight = np.repeat(terms[part], many)
            for x, y in ((a, b), (b, a)):
                value = weight * (away(p[x], p[y]) - away(p[x], absent[y]) - away(absent[x], p[y]) + away(absent[x], absent[y]))
                key, at = np.unique((lang_of_row[row[x]] * len(source.dictionary) + source_code[x]) * len(source.dictionary) + source_code[y], return_inverse=True)
                total = np.zeros(len(key), np.int64)
                np.add.at(total, at, value)
                both, other = np.divmod(key, len(source.dictionary))
                own = np.divmod(both, len(source.dictionary))
                columns = [lang.dictionary.take(pa.array(own[0])), source.dictionary.take(pa.array(own[1])), source.dictionary.take(pa.array(other)), pa.array(total)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])


def away(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def between_sources(sources: DataFrame, weighed: DataFrame) -> DataFrame:
    """The difference of every source from each other one of its language."""
    places = weighed.select("lang", F.inline("path"))
    levels = places.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    levels = levels.groupBy("lang", "source").agg(F.collect_list(F.struct("p", "terms")).alias("levels"))
    known = sources.join(levels, ["lang", "source"], "left").select("lang", "source", "kept", "absent", "levels")
    other = known.select("lang", F.col("source").alias("item"), F.col("absent").alias("q"), F.col("levels").alias("q_levels"))
    neither = difference(F.col("absent"), F.col("q"))
    total = lambda levels, value: F.coalesce(F.aggregate(levels, F.lit(0).cast("long"), lambda sum, x: sum + x["terms"] * (value(x["p"]) - neither)), F.lit(0))
    value = (
        F.col("kept") * neither
        + total("levels", lambda p: difference(p, F.col("q")))
        + total("q_levels", lambda q: difference(F.col("absent"), q))
    )
    apart = known.join(other, "lang").where("source <> item").select("lang", "source", "item", F.coalesce(value, F.lit(0)).alias("value"))

    paths = weighed.groupBy("lang", "path").agg(F.count("*").alias("terms")).where(F.size("path") > 1)
    paths = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    shared = paths.mapInArrow(shared_terms, "lang string, source string, item string, value long")
    return apart.unionByName(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How every source differs from the others of its language, and in which terms it stands out.

    Part ``pair`` has a row for each other source (``item``), ranked from the most different one on. Part ``term``
    has up to ``top_terms`` terms that the source uses more than its language does, by their part in that difference.
    Null text, language and source count as empty ones; every row is a document, repeated rows too. Terms are
    runs of letters (A-Z as small ones) in at least ``least_documents`` documents of the language. Sources
    without such terms have their pairs too. Other columns are ignored; no rows give no rows.
    """
    rows = cut(term_rows(documents, least_documents))
    kept = rows.where("term is not null")
    sources = rows.where("term is null").select("lang", F.explode("sources.source").alias("source"))
    sizes = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("places").alias("places"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), (F.count("*") + F.sum("places")).alias("lang_size"))
    sources = sources.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang",
        "source",
        F.coalesce("kept", F.lit(0)).alias("kept"),
        "lang_size",
        (F.coalesce("places", F.lit(0)) + F.col("kept")).alias("size"),
    )
    sources = cut(sources.withColumn("absent", share(F.lit(0), F.col("size"))))

    by_lang = sources.where("kept > 0").groupBy("lang").agg(
        F.first("lang_size").alias("lang_size"),
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("size", "absent")))).alias("known"),
    )
    if sources.limit(MOST_SENT + 1).count() <= MOST_SENT:
        by_lang = F.broadcast(by_lang)
    size_of = lambda x: F.col("known")[x["source"]]
    item = lambda x: F.struct(x["source"], share(x["places"], size_of(x)["size"]).alias("p"), size_of(x)["absent"].alias("absent"))
    weighed = kept.join(by_lang, "lang").select("lang", "term", share(F.col("places"), F.col("lang_size")).alias("q"), F.transform("sources", item).alias("path"))

    terms = weighed.select("lang", "term", "q", F.inline("path")).where("p > q")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    pairs = between_sources(sources, weighed).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top_terms))
