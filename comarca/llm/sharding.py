"""Dealing rows out to shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.lineage import cut

#: The ring is counted in this many stretches, so that no more than their counts ever meet in one place.
STRETCHES = 1 << 14


def ring(shards: int, virtual_nodes: int, seed: int = 7) -> np.ndarray:
    """The shard that owns each stretch: that of the next virtual node clockwise.

    The nodes of a shard depend on its number alone, so one more shard adds
    nodes and moves none.
    """
    owner = np.full(STRETCHES, -1)
    for shard in range(shards):
        nodes = np.random.default_rng([seed, shard]).integers(0, STRETCHES, virtual_nodes)
        owner[nodes[owner[nodes] < 0]] = shard
    nodes = np.flatnonzero(owner >= 0)
    return owner[nodes[np.searchsorted(nodes, np.arange(STRETCHES)) % len(nodes)]]


def flow(counts: np.ndarray, owner: np.ndarray, shards: int) -> list[tuple[int, int, int, int]]:
    """How the rows of each stretch spread when full shards pass them on clockwise.

    Every shard takes the same number of rows, but for one more where they do
    not divide. First each stretch fills its own shard; what finds it full moves
    to the next virtual node, all stretches in step, until it finds room.
    Returns (stretch, rank of the first row, shard, slot of that row there),
    ranks counted within the stretch.
    """
    total = int(counts.sum())
    room = np.full(shards, total // shards)
    room[: total % shards] += 1
    taken, at = np.zeros(shards, np.int64), np.zeros(len(counts), np.int64)
    turns = np.flatnonzero(owner != np.roll(owner, 1))
    turns = turns if len(turns) else np.zeros(1, np.int64)
    plan = []
    waiting = deque((int(s), int(np.searchsorted(turns, s, "right")) - 1) for s in np.flatnonzero(counts))
    while waiting:
        stretch, node = waiting.popleft()
        shard = int(owner[turns[node % len(turns)]])
        took = min(int(counts[stretch] - at[stretch]), int(room[shard] - taken[shard]))
        if took:
            plan.append((stretch, int(at[stretch]), shard, int(taken[shard])))
            at[stretch] += took
            taken[shard] += took
        if at[stretch] < counts[stretch]:
            waiting.append((stretch, node + 1))
    return plan


def place_on_ring(rows: DataFrame, key: list[str], shards: int, virtual_nodes: int = 64) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to every row.

    A row's place on the ring is the hash of its ``key`` columns; null is a
    value like any other. Shards hold equally many rows, at most one apart, and
    rows move only where a full shard passes them on. Rows that are equal in
    all key columns share a place and are dealt out in any order. An empty
    table stays empty.

    Only the counts of a fixed number of stretches of the ring reach Spark's
    driver. Rows are ranked within their stretch, so no task gets more than a
    small, even part of them.
    """
    spark = rows.sparkSession
    place = F.xxhash64(*key)
    placed = cut(rows.withColumn("_place", place).withColumn("_stretch", F.pmod("_place", F.lit(STRETCHES)).cast("int")))
    counts = np.zeros(STRETCHES, np.int64)
    for row in placed.groupBy("_stretch").count().collect():
        counts[row["_stretch"]] = row["count"]
    plan = spark.createDataFrame(
        flow(counts, ring(shards, virtual_nodes), shards), "_stretch int, _first long, shard int, _slot long"
    )
    parts = plan.groupBy("_stretch").agg(F.sort_array(F.collect_list(F.struct("_first", "shard", "_slot"))).alias("_parts"))
    within = Window.partitionBy("_stretch").orderBy("_place", *key)
    part = F.element_at(F.filter("_parts", lambda p: p["_first"] <= F.col("_rank")), -1)
    return (
        placed.withColumn("_rank", F.row_number().over(within).cast("long") - 1)
        .join(F.broadcast(parts), "_stretch")
        .withColumn("_part", part)
        .withColumn("shard", F.col("_part.shard"))
        .withColumn("slot", F.col("_part._slot") + F.col("_rank") - F.col("_part._first"))
        .drop("_place", "_stretch", "_rank", "_parts", "_part")
    )
