"""Operators on small hand-made rows, against brute-force expectations."""

from __future__ import annotations

import math
import os
import random
import re

from conftest import rows_of
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import keyed_sum, salted_sum
from tallyflow.operators.latest import first_per_key, latest_per_key
from tallyflow.operators.maintenance import compact_partitions, count_data_files, filter_and_shrink
from tallyflow.plans.common import keyed_amounts
from tallyflow.plans.enrichment import enrich_members
from tallyflow.plans.topic_audit import resume_from_commits

MSG = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def messages(spark, rows):
    """Broker rows from (partition, offset, key, value) tuples made up for the test."""
    data = [(None if k is None else k.encode(), None if v is None else v.encode(), "t", p, o, None, 0) for p, o, k, v in rows]
    return spark.createDataFrame(data, MSG).withColumn("timestamp", F.timestamp_seconds(F.col("offset")))


def lines_df(spark, lines):
    return messages(spark, [(0, i, None, v) for i, v in enumerate(lines)])


def test_keyed_sum_golden(spark):
    df = keyed_amounts(lines_df(spark, ["x,1,p", "x,2.5,q", "y,oops,r", ",4,s", "z,1,", "x,1"]))
    assert rows_of(keyed_sum(df, ["a"], "b")) == sorted([("x", 3.5), ("y", None), ("", 4.0)], key=repr)


def test_enrichment_golden(spark):
    dim = spark.createDataFrame([(10, "sales"), (20, "ops")], "id int, name string")
    batch = lines_df(spark, ["10,ann", "10,ann", "20,bo", "99,cy", "zz,di", "10,"])
    assert rows_of(enrich_members(batch, dim)) == sorted([("sales", "ann"), ("sales", "ann"), ("ops", "bo")], key=repr)


A4 = [(0, 0, "k1", "a"), (0, 1, "k2", "b"), (0, 3, "k1", "c"), (0, 4, "k2", None), (1, 7, "k3", "d")]


def test_compaction_with_tombstones_golden(spark):
    m = messages(spark, A4)
    latest = latest_per_key(m, ["key"], ["timestamp", "partition", "offset"], deleted="value", columns=["key", "value"])
    got = rows_of(latest.select(F.col("key").cast("string"), F.col("value").cast("string")))
    assert got == [("k1", "c"), ("k3", "d")]


def test_first_per_key_matches_a_sort(spark):
    rng = random.Random(7)
    words = ["", "a", "ab", "abc", "b", "ba", "z", None]
    rows = [(rng.randrange(4), rng.choice(words), rng.choice([None, 1, 2, 3]), rng.random()) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, s string, n int, x double")
    got = {r[0]: tuple(r) for r in first_per_key(df, ["k"], [("s", "desc"), ("n", "asc"), ("x", "desc")], ["s", "n", "x"]).collect()}

    def sort_key(r):
        # descending s with NULL last, ascending n with NULL first, descending x
        return (r[1] is None, tuple(-ord(c) for c in r[1]) + (1,) if r[1] is not None else (), r[2] is not None, r[2] or 0, -r[3])

    for k in range(4):
        group = [r for r in rows if r[0] == k]
        best = min(group, key=sort_key)
        assert got[k] == best


def test_salted_equals_unsalted(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randrange(20)}", f"{rng.uniform(-5, 5):.2f}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v string, i int")
    plain = {r[0]: r[1] for r in keyed_sum(df, ["k"], "v").collect()}
    for salts in (1, 5, 16):
        salted = {r[0]: r[1] for r in salted_sum(df, ["k"], "v", salts=salts, salt_by=["i"]).collect()}
        assert plain.keys() == salted.keys()
        assert all(math.isclose(plain[k], salted[k], abs_tol=1e-9) for k in plain)


def test_partition_compaction_keeps_rows_and_bounds_files(spark, scratch):
    rows = [(f"t{i % 3}", i % 5, f"payload-{i}" * (1 + i % 7)) for i in range(3000)]
    src = spark.createDataFrame(rows, "topic string, day int, v string")
    src.repartition(30).write.partitionBy("topic", "day").parquet(f"{scratch}/src")
    out = compact_partitions(spark, f"{scratch}/src", f"{scratch}/dst", ["topic", "day"], target_bytes=4000)
    assert rows_of(out.select("topic", "day", "v")) == rows_of(src)
    sizes: dict[str, int] = {}
    for root, _, files in os.walk(f"{scratch}/src"):
        for f in files:
            if f.endswith(".parquet"):
                sizes[os.path.relpath(root, f"{scratch}/src")] = sizes.get(os.path.relpath(root, f"{scratch}/src"), 0) + os.path.getsize(os.path.join(root, f))
    counts = {os.path.relpath(k.replace("file:", ""), f"{scratch}/dst"): v for k, v in count_data_files(spark, f"{scratch}/dst").items()}
    assert set(counts) == set(sizes)
    for part, n in counts.items():
        assert n <= math.ceil(sizes[part] / 4000) + 1


def test_filter_and_shrink_file_count(spark, scratch):
    df = spark.range(0, 5000, numPartitions=50).withColumn("t", F.col("id") % 4)
    filter_and_shrink(df, F.col("t") == 1, 3).write.parquet(f"{scratch}/out")
    assert sum(count_data_files(spark, f"{scratch}/out").values()) <= 3
    assert spark.read.parquet(f"{scratch}/out").count() == 1250


def test_transforms_stay_in_the_jvm(spark):
    from tallyflow.plans.rollups import department_bucket_totals

    m = lines_df(spark, ["1,ann,2024-03-01 09:00:00,100,10"])
    dim = spark.createDataFrame([(10, "sales")], "id int, name string")
    plan = department_bucket_totals(m, dim)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_group_resumes_on_many_topic_partitions(spark, scratch):
    # made-up topics of 400 partitions each; every third one has no commit of the group
    rows = [(topic, p, o) for topic in ("a", "b") for p in range(400) for o in (p, p + 1, p + 2, p + 2)]
    spark.createDataFrame([(None, b"x", *row, None, 0) for row in [*rows, (None, 1, 9), ("a", None, 9)]], MSG).write.parquet(f"{scratch}/topic_messages.parquet")
    commits = [(group, topic, p, p + at, at) for group, at in (("audit-job", 1), ("audit-job", 2), ("other", 3)) for topic in ("a", "b") for p in range(400) if p % 3]
    log = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, at long")
    log.withColumn("committed_at", F.timestamp_seconds("at")).write.parquet(f"{scratch}/offset_commits.parquet")
    got = resume_from_commits(spark, scratch).select("topic", "partition", "offset")
    assert sorted(map(tuple, got.collect())) == sorted(r for r in rows if r[2] >= r[1] + (2 if r[1] % 3 else 0))


def test_group_without_any_topic_partition_resumes_with_nothing(spark, scratch):
    spark.createDataFrame([], MSG).write.parquet(f"{scratch}/topic_messages.parquet")
    spark.createDataFrame([], "group_id string, topic string, partition int, committed_offset long, committed_at timestamp").write.parquet(f"{scratch}/offset_commits.parquet")
    assert resume_from_commits(spark, scratch).count() == 0
