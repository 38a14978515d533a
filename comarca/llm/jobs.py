"""The corpus operators applied to the tables of a folder, with their production parameters.

Each job reads whole tables and returns one digest row per document, piece or
match; the operators themselves return texts, token ids and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import (
    co_training,
    license_notices,
    line_templates,
    mixing,
    nearest,
    packing,
    pseudonyms,
    quality_rules,
    sharding,
    similar_sets,
    source_divergence,
    subword_lattice,
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens, with a checksum of its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(read_table(spark, base_dir, "documents"), ranks)
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_to",
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard (of 16) and the slot in it of every document, with as many documents in each shard."""
    docs = read_table(spark, base_dir, "documents")
    keyed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.place_on_ring(keyed, ["doc_id", "text_crc32", "size"], shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics of every document, and whether it is kept once its source's shared lines are taken off."""
    return quality_rules.shared_line_rules(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, named by its least document."""
    return similar_sets.similar_documents(read_table(spark, base_dir, "documents"))


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every source differs from the others of its language, and the terms that it stands out by."""
    return source_divergence.divergence(read_table(spark, base_dir, "documents"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document's text is to a model that learns from four fifths of the documents."""
    fifth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subword_lattice.likelihood(read_table(spark, base_dir, "documents"), vocabulary, fifth != 1)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector, among all of them."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest.most_similar(vectors, "vec_id % 50 = 0")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license phrases of every document: how many, where the first and last begin, and what they stand for."""
    found = license_notices.scan(read_table(spark, base_dir, "documents"))
    plain = F.filter("notices", lambda n: n["errors"].isNull())
    words = F.transform(plain, lambda n: n["first_word"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(plain).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(plain).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the training mix takes so that sources reach their target shares."""
    mixed = mixing.mix(read_table(spark, base_dir, "documents").select("doc_id", "source", "text"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def pseudonymised_documents(spark: SparkSession, base_dir: str, key: str = "change-me") -> DataFrame:
    """Every document with its personal data replaced by pseudonyms made with a secret key."""
    return pseudonyms.pseudonymise(read_table(spark, base_dir, "documents").select("doc_id", "text"), key)


def documents_without_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in other documents."""
    return line_templates.drop_templates(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def good_documents(labels: DataFrame) -> DataFrame:
    """Labels for the quality classifier: good are those of quality that are not toxic."""
    toxic = F.coalesce(F.col("toxic"), F.lit(0))
    return labels.select("doc_id", (F.col("quality") * (1 - toxic)).alias("good"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "source", "text")
    labels = good_documents(read_table(spark, base_dir, "labels"))
    return co_training.classify(docs, labels).select("doc_id", "score", "kept")
