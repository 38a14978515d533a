"""Choosing how often each document is taken, so that sources reach target numbers of tokens."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.lineage import cut, sent_along

#: How near to its target the sum of a source's rates comes, as a share of the target.
CLOSE = 1e-4
#: Rounding offsets tried at once, and how often the best stretch of them is divided again.
OFFSETS, ROUNDS = 32, 3


def source_targets(sizes: DataFrame, weights: list[int], most_copies: int) -> DataFrame:
    """The share of all tokens that each source should have: ``source``, ``source_size``, ``target``.

    ``sizes`` has a row per source. Sources in order of their code points, null
    last, have the ``weights`` in turn. No target exceeds ``most_copies`` times
    its source's size; what is over goes to the others by weight. In the order
    of size per weight, the sources that are held back come first, so running
    sums find the level that the others share.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.lit(weights), F.pmod(turn, F.lit(len(weights))) + 1)
    most = F.col("source_size") * most_copies
    before = everything.orderBy("_level", "_turn").rowsBetween(Window.unboundedPreceding, -1)
    weighed = sizes.withColumn("_turn", turn).withColumn("_weight", weight).withColumn("_level", most / F.col("_weight"))
    total = F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum(most).over(before), F.lit(0))
    rest = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    return (
        weighed.withColumn("_share", left / rest)
        .withColumn("_first", F.when(F.col("_level") > F.col("_share"), F.struct("_level", "_turn", "_share")))
        .withColumn("_share", F.min("_first").over(everything)["_share"])
        .withColumn("target", F.least(most, F.coalesce(F.col("_share") * F.col("_weight"), most)).cast("double"))
        .select("source", "source_size", "target")
    )


def _tilt(groups: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Add ``tilt`` to every source: with rates ``exp(tilt * size / unit)``, its documents bring the target.

    Newton's method on the dual of each source's token constraint, one pass over
    the counted sizes for a step of all sources, until all are ``CLOSE`` to their
    targets. The least size bounds the solution: no document changes its rate
    less. A step that leaves the interval known to hold the solution is replaced
    by the middle of that interval.
    """
    least = groups.filter("size > 0").groupBy("_key").agg(F.min("size").alias("_least"))
    reach = F.col("unit") / F.coalesce("_least", F.lit(1))
    share = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(1.0))
    high = F.when(share > 1, reach * math.log(most)).otherwise(0.0)
    state = cut(
        sources.join(least, "_key", "left")
        .withColumns({"_low": F.when(share < 1, reach * F.ln(share)).otherwise(0.0), "_high": high})
        .withColumns({"tilt": F.when(share >= most, F.col("_high")).otherwise(0.0), "_done": F.lit(False)})
        .drop("_least")
    )
    feature = F.col("size") / F.col("unit")
    rate = F.least(F.exp(F.col("tilt") * feature), F.lit(float(most)))
    tokens = F.col("size") * F.col("rows") * rate
    free = F.when(rate < most, tokens).otherwise(0.0)
    over = F.col("_tokens") > F.col("target")
    wanted = F.col("target") - F.col("_tokens") + F.col("_free")
    newton = F.when(
        (wanted > 0) & (F.col("_slope") > 0), F.col("tilt") + F.ln(wanted / F.col("_free")) * F.col("_free") / F.col("_slope")
    )
    inside = (newton > F.col("_low")) & (newton < F.col("_high"))
    width = F.col("_high") - F.col("_low")
    done = (F.abs(F.col("_tokens") - F.col("target")) <= CLOSE * F.col("target")) | (
        width <= 1e-12 * F.greatest(F.abs("_low"), F.abs("_high"))
    )
    while not state.filter(~F.col("_done")).isEmpty():
        sums = (
            groups.join(sent_along(state.select("_key", "unit", "tilt")), "_key")
            .groupBy("_key")
            .agg(F.sum(tokens).alias("_tokens"), F.sum(free).alias("_free"), F.sum(free * feature).alias("_slope"))
        )
        bounded = (
            state.join(sums, "_key")
            .withColumn("_done", done)
            .withColumns(
                {
                    "_low": F.when(over, F.col("_low")).otherwise(F.col("tilt")),
                    "_high": F.when(over, F.col("tilt")).otherwise(F.col("_high")),
                }
            )
        )
        step = F.when(F.col("_done"), F.col("tilt")).when(inside, newton).otherwise((F.col("_low") + F.col("_high")) / 2)
        state = cut(bounded.withColumn("tilt", step).drop("_tokens", "_free", "_slope"))
    return state.drop("_low", "_high", "_done")


def _copies(offset, most: int):
    """Whole copies: the rate, a fixed random part of one and the source's offset, rounded down."""
    rate = F.least(F.exp(F.col("tilt") * F.col("size") / F.col("unit")), F.lit(float(most)))
    return F.greatest(F.lit(0), F.least(F.lit(most), F.floor(rate + F.col("_chance") + offset)))


def _raised():
    """What a document's rate is raised by in all: each part holds for documents up to a size."""
    return F.aggregate(
        "raised", F.lit(0.0), lambda total, part: total + F.when(F.col("size") <= part["fits"], part["by"]).otherwise(0.0)
    )


def _offset(sized: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Add ``raised`` to every source: the largest offsets with which whole copies, ``tokens`` in all, stay within the target.

    One more copy of a very long document may be too much and end the search
    early. What is then missing is made up by the documents that fit into it.
    """
    none = F.array().cast("array<struct<fits: double, by: double>>")
    state = sources.withColumns({"raised": none, "tokens": F.lit(0).cast("long"), "_fits": F.lit(float("inf"))})
    first, more = -1.0, True
    while more:
        state = state.withColumns({"_by": F.lit(first), "_step": F.lit((most - first) / OFFSETS), "_before": F.col("tokens")})
        for _ in range(ROUNDS):
            tried = sized.join(sent_along(state), "_key").withColumn("_base", _raised() if first == 0 else F.lit(0.0))
            by = lambda i: F.when(F.col("size") <= F.col("_fits"), F.col("_by") + i * F.col("_step")).otherwise(0.0)
            sums = [F.sum(F.col("size") * _copies(F.col("_base") + by(i), most)).alias(f"_{i}") for i in range(OFFSETS)]
            tokens = F.array(*(f"_{i}" for i in range(OFFSETS)))
            best = F.greatest(F.lit(1), F.size(F.filter(tokens, lambda x: x <= F.col("target"))))
            state = cut(
                state.join(tried.groupBy("_key").agg(*sums), "_key")
                .withColumns({"_by": F.col("_by") + (best - 1) * F.col("_step"), "tokens": F.element_at(tokens, best)})
                .withColumn("_step", F.col("_step") / OFFSETS)
                .select(*state.columns)
            )
        part = F.struct(F.col("_fits").alias("fits"), F.col("_by").alias("by"))
        state = state.withColumns({"raised": F.array_append("raised", part), "_fits": F.col("target") - F.col("tokens")})
        more = not state.filter((F.col("_fits") > 10 * CLOSE * F.col("target")) & (F.col("tokens") > F.col("_before"))).isEmpty()
        first = 0.0
    return state.drop("_fits", "_by", "_step", "_before")


def _extras(sized: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Add ``extras`` to every source: documents that one more copy of brings it closer to its target.

    A few documents of each order of size are candidates; the largest that
    still fits is taken, again and again.
    """
    spare = (
        sized.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        .join(sent_along(sources), "_key")
        .filter(_copies(_raised(), most) < most)
        .groupBy("_key", F.floor(F.log2("size")), F.pmod(F.xxhash64("doc_id"), F.lit(8)))
        .agg(F.max(F.struct("size", "doc_id")).alias("_spare"))
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("_spare"), asc=False).alias("_spare"))
    )
    missing = F.col("target").cast("long") - F.col("tokens")
    start = F.struct(missing.alias("missing"), F.array().cast("array<long>").alias("taken"))

    def take(state, document):
        more = F.struct(
            (state["missing"] - document["size"]).alias("missing"),
            F.array_append(state["taken"], document["doc_id"]).alias("taken"),
        )
        return F.when(document["size"] <= state["missing"], more).otherwise(state)

    extras = F.aggregate("_spare", start, take)["taken"]
    none = F.array().cast("array<long>")
    return cut(sources.join(spare, "_key", "left").withColumn("extras", F.coalesce(extras, none)).drop("_spare"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Say how many copies of each document the mix takes: ``size``, ``source_size``, ``target``, ``copies``.

    A document's size is its number of blank-separated words. Sources get the
    targets of ``source_targets``. Within a source, the rates closest in entropy
    to one copy each that meet the target grow or fall exponentially with a
    document's size. They are rounded by a hash of the document, so that runs
    agree, with an offset for each source and a few extra copies that bring the
    sum to its target as nearly as whole documents allow.

    Only sums for each source, or for each size in it, are shuffled; documents
    stay where they are. Null and empty texts have size 0. Null is a source like
    any other, the last one. Repeated rows are taken alike. An empty table stays
    empty. All columns of ``docs`` are returned; any of the added names that it
    has already are replaced.
    """
    names = [name for name in docs.columns if name.lower() not in ("size", "source_size", "target", "copies")]
    whole = F.struct(*[F.col(f"`{name}`") for name in names]).alias("_document")
    docs = docs.select(whole, "text", "source", "doc_id")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    sized = cut(docs.select(key.alias("_key"), "source", "doc_id", size.alias("size"), chance.alias("_chance")))
    groups = cut(sized.groupBy("_key", "source", "size").agg(F.count("*").alias("rows")))
    words = F.col("size") * F.col("rows")
    sums = groups.groupBy("source").agg(F.sum(words).alias("source_size"), F.sum(words * F.col("size")).alias("_squares"))
    targets = source_targets(sums.select("source", "source_size"), list(weights), most_copies)
    unit = F.greatest(F.lit(1.0), F.coalesce(F.col("_squares") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(1.0)))
    sources = cut(
        targets.withColumn("_key", key)
        .join(sums.select(key.alias("_key"), unit.alias("unit")), "_key")
        .select("_key", "source_size", "target", "unit")
    )
    sources = _tilt(groups.select("_key", "size", "rows"), sources, most_copies)
    sources = _extras(sized, _offset(sized, sources, most_copies), most_copies)
    one_more = F.coalesce(F.array_contains("extras", F.col("doc_id")), F.lit(False)).cast("int")
    return (
        docs.select("_document", key.alias("_key"), "doc_id", size.alias("size"), chance.alias("_chance"))
        .join(sent_along(sources), "_key")
        .withColumn("copies", (_copies(_raised(), most_copies) + one_more).cast("int"))
        .select("_document.*", "size", "source_size", "target", "copies")
    )
