"""Operators on hand-built frames: numbering under skew, merge policies, keep-first."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from comarca.operators.dedup import keep_first, keep_last
from comarca.operators.merge import apply_policy, side_values
from comarca.operators.ordering import number_within_groups


def test_numbering_matches_row_number_with_a_hot_group(spark):
    # one group holds most rows; null group values and null order values included
    rows = [("hot", i % 13 if i % 17 else None, i) for i in range(3000)]
    rows += [(None, 1, 5000 + i) for i in range(40)] + [(f"g{i % 50}", i % 3, 9000 + i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, o int, id int")
    got = number_within_groups(df, ["g"], ["o", "id"], "rn")
    w = Window.partitionBy("g").orderBy(F.col("o").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = df.withColumn("rn2", F.row_number().over(w))
    j = got.join(want, "id")
    assert j.count() == df.count()
    assert j.where("rn <> rn2").count() == 0
    buckets_of_hot = got.where("g = 'hot'").select(F.max("rn")).first()[0]
    assert buckets_of_hot == 3000


def test_keep_first_and_last(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (2, None, 5), (None, "n", 2), (None, "m", 1)],
                               "k int, v string, o int")
    first = {r.k: r.v for r in keep_first(df, ["k"], ["o"]).collect()}
    last = {r.k: r.v for r in keep_last(df, ["k"], ["o"]).collect()}
    assert first == {1: "b", 2: None, None: "m"}
    assert last == {1: "a", 2: None, None: "n"}


def test_merge_policies(spark):
    # target rows (src false) and source rows (src true) of three keys
    rows = [(1, False, 10.0, "t1", 1), (1, True, 11.0, "s1", 5), (2, False, 20.0, "t2", 2), (3, True, 30.0, "s3", 6),
            (3, True, None, "s3b", 7)]
    df = spark.createDataFrame(rows, "k int, src boolean, q double, f string, line_id int")
    sides = side_values(df, ["k"], F.col("src"), ["q"], ["f"])
    ign = {r.k: (r.q, r.f) for r in apply_policy(sides, ["k"], ["q", "f"], "insert_ignore").collect()}
    ups = {r.k: (r.q, r.f) for r in apply_policy(sides, ["k"], ["q", "f"], "upsert").collect()}
    upd = {r.k: (r.q, r.f) for r in apply_policy(sides, ["k"], ["q", "f"], "update_columns", update=["q"]).collect()}
    assert ign == {1: (10.0, "t1"), 2: (20.0, "t2"), 3: (30.0, "s3")}
    assert ups == {1: (11.0, "s1"), 2: (20.0, "t2"), 3: (30.0, "s3")}
    assert upd == {1: (11.0, "t1"), 2: (20.0, "t2"), 3: (30.0, "s3")}
