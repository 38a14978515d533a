"""Removal of lines whose template recurs in many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.lineage import cut, sent_along

#: A word with a digit, matched from its start, so that long words cost no more than their length.
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*"
FIELD = "<*>"


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with enough words: its document, place, and path in the tree (word count, leading words)."""
    line = F.trim("line")
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, VARIABLE, FIELD)).otherwise(line)
    return (
        docs.select("_doc", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .withColumn("line", masked)
        .withColumn("words", F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    )


def _varied(words: DataFrame, lines: DataFrame, firsts: list[Column], least_documents: int) -> DataFrame:
    """Lines that share the ``need`` most common of their words with lines of enough texts: ``template``, ``first``.

    A field's words are rarer than the words around it, so they come last and
    do not part the lines of a template. Lines with a template of their own
    (``own``) count for the others but are not returned.
    """
    common = cut(words.groupBy("word").agg(F.sum("texts").alias("n")).filter(F.col("n") >= least_documents))
    by_use = Window.partitionBy("template").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, 0)
    grouped = cut(
        words.join(sent_along(common), "word")
        .withColumns({"_at": F.row_number().over(by_use), "group": F.bit_xor("word").over(by_use)})
        .filter(F.col("_at") == F.col("need"))
        .select("template", "texts", "own", "group")
    )
    shared = grouped.groupBy("group").agg(F.sum("texts").alias("all"), F.min("own").alias("done"))
    shared = cut(shared.filter(~F.col("done") & (F.col("all") >= least_documents)).select("group"))
    members = cut(grouped.join(sent_along(shared), "group").select("template", "own", "group"))
    found = lines.join(sent_along(members), "template").groupBy("group").agg(*firsts)
    found = cut(found.filter(F.col("texts") >= least_documents).select("group", "first"))
    return members.filter(~F.col("own")).join(sent_along(found), "group").select("template", "first")


def drop_templates(
    docs: DataFrame,
    least_documents: int = 10,
    least_words: int = 3,
    leading: int = 3,
    alike: float = 0.7,
    long_words: int = 50,
) -> DataFrame:
    """Take out lines whose template stands in ``least_documents`` different texts or more.

    A tree of fixed depth sorts lines by their number of words, then by their
    ``leading`` words, with words that hold a digit as variable fields. Lines
    that are equal by then share a template. So do the lines of one leaf whose
    most common words, ``alike`` of all their words, are the same: the other
    places are variable fields too. A leaf may hold any number of templates,
    all found in one pass. A line of ``long_words`` words or more is a passage that
    no two texts have by chance, so it goes from the second text on that has it,
    apart from words with a digit. The document with the least ``doc_id`` keeps
    its lines, so a passage is never lost altogether; equal texts count as one
    and all keep them. Lines of fewer than ``least_words`` words are left alone.

    Returns the columns of ``docs`` with the shortened ``text`` and
    ``dropped_lines``, which replaces any such column. Null and empty texts stay
    as they are, as do repeated rows, which are treated alike; a document that
    loses all its lines is left with an empty text. An empty table stays empty.
    """
    docs = docs.drop("dropped_lines")
    keyed = docs.withColumn("_doc", F.xxhash64("text"))
    path = F.xxhash64("words", F.substring_index("line", " ", leading))
    lines = cut(
        _lines(keyed)
        .filter(F.col("words") >= least_words)
        .select("_doc", "doc_id", "at", path.alias("leaf"), F.xxhash64("line").alias("template"), (F.col("words") >= long_words).alias("long"))
    )
    firsts = [F.countDistinct("_doc").alias("texts"), F.min(F.struct("doc_id", "_doc"))["_doc"].alias("first")]
    own = F.col("texts") >= F.when(F.col("long"), 2).otherwise(least_documents)
    busy = cut(lines.groupBy("leaf", "long").agg(F.countDistinct("_doc").alias("texts")).filter(own))
    exact = lines.join(sent_along(busy.select("leaf")), "leaf", "left_semi").groupBy("leaf", "template", "long").agg(*firsts)
    exact = cut(exact)
    often = exact.filter(own).select("template", "first")

    crowded = exact.groupBy("leaf").agg(F.sum("texts").alias("all"), F.min(own).alias("done"))
    crowded = cut(crowded.filter(~F.col("done") & (F.col("all") >= least_documents)).select("leaf"))
    wanted = cut(exact.join(sent_along(crowded), "leaf", "left_semi").select("template", "leaf", "texts", own.alias("own")))
    split = F.split("line", " ")
    words = (
        _lines(keyed.select("_doc", "doc_id", "text"))
        .join(sent_along(crowded.select(F.col("leaf").alias("_leaf"))), path == F.col("_leaf"), "left_semi")
        .withColumn("template", F.xxhash64("line"))
        .join(sent_along(wanted), "template")
        .groupBy("template")
        .agg(*(F.first(name).alias(name) for name in ("line", "leaf", "texts", "own")))
        .withColumn("need", F.greatest(F.lit(1), F.ceil(F.size(split) * alike) - leading + 1))
        .select("template", "leaf", "texts", "own", "need", F.posexplode(split).alias("place", "word"))
        .filter(F.col("place") >= leading - 1)
        .select("template", "texts", "own", "need", F.xxhash64("leaf", "place", "word").alias("word"))
    )
    recurring = cut(often.unionByName(_varied(cut(words), lines, firsts, least_documents)))
    dropped = (
        lines.join(sent_along(recurring), "template")
        .filter(F.col("_doc") != F.col("first"))
        .groupBy("_doc")
        .agg(F.collect_set("at").alias("_dropped"))
    )
    return _without(keyed.join(dropped, "_doc", "left"), F.col("_dropped")).drop("_doc", "_dropped")


def _without(docs: DataFrame, places: Column) -> DataFrame:
    split = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), places)
    shortened = F.array_join(F.transform(kept, lambda at: F.get(split, at)), "\n")
    return docs.withColumns(
        {
            "text": F.when(places.isNull(), F.col("text")).otherwise(shortened),
            "dropped_lines": F.coalesce(F.size(places), F.lit(0)),
        }
    )
