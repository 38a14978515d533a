"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir) and returns the documents for the next
one; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import co_training, jobs, line_templates, mixing, packing, similar_sets
from comarca.llm.lineage import cut, ready_checkpoints, sent_along


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = jobs.good_documents(jobs.read_table(spark, base_dir, "labels"))
    return co_training.classify(docs, labels).filter("kept").select(*docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that recur in others; one that has nothing else goes."""
    left = line_templates.drop_templates(docs).filter("dropped_lines = 0 or text <> ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of every group of near-duplicates, with the least id in it; rows without words stay as they are."""
    content = F.xxhash64("doc_id", "text")
    groups = similar_sets.similar_documents(docs.select(content.alias("doc_id"), "text")).filter("n_shingles > 0")
    groups = cut(groups.groupBy(F.col("doc_id").alias("_content"), "component_id").agg(F.count("*").alias("_rows")))
    ids = docs.select(content.alias("_content"), "doc_id").distinct()
    least = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_content"))["_content"]
    firsts = groups.join(ids, "_content").groupBy("component_id").agg(least.alias("_first"), F.count("*").alias("_members"))
    firsts = cut(firsts.filter("_members > 1").select("component_id", "_first"))
    other = F.coalesce(F.col("_content") != F.col("_first"), F.lit(False))
    marked = groups.join(sent_along(firsts), "component_id", "left").withColumn("_other", other)
    marked = cut(marked.filter("_other or _rows > 1").select("_content", "_other"))
    rows = docs.withColumn("_content", content).join(sent_along(marked), "_content", "left")
    repeated = rows.filter("not _other").dropDuplicates(["_content"])
    return rows.filter("_other is null").unionByName(repeated).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix(docs)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; what each returns is written to the checkpoint folder."""
    ready_checkpoints(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid4().hex}"
    docs = jobs.read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
