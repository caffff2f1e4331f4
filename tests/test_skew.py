"""Hot keys are found, spread over tasks, and change no result."""

from __future__ import annotations

from conftest import rows_of
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import keyed_sum, salted_sum
from tallyflow.operators.joins import join_dimension, join_spread
from tallyflow.operators.skew import hot_key_hashes, salt_of_hot


def _records(spark):
    """A third of the rows have key 7, a tenth have none, the rest have 3,000 keys."""
    key = F.when(F.col("id") % 3 == 0, F.lit("7")).when(F.col("id") % 10 != 1, (F.col("id") % 3000 + 100).cast("string"))
    return spark.range(30_000).select("id", key.alias("k"), (F.col("id") % 11).cast("string").alias("v"))


def test_only_hot_keys_are_split(spark):
    df = _records(spark)
    hot = hot_key_hashes(df, ["k"])
    groups = df.withColumn("salt", salt_of_hot(["k"], hot, 16, ["id"])).groupBy("k").agg(F.countDistinct("salt").alias("n"))
    assert {r.k: r.n for r in groups.where("n > 1").collect()} == {"7": 16, None: 16}
    assert hot_key_hashes(df.where("k > '7'"), ["k"]) == []
    assert hot_key_hashes(df.where("false"), ["k"]) == []


def test_split_sums_equal_plain_sums(spark):
    df = _records(spark)
    plain = rows_of(keyed_sum(df, ["k"], "v"))
    for share in (0.01, 0.2, 0.9):
        assert rows_of(salted_sum(df, ["k"], "v", salt_by=["id"], min_share=share)) == plain


def test_large_dimension_is_joined_by_spreading_hot_keys(spark):
    df = _records(spark)
    dim = spark.range(1500).select("id", F.concat(F.lit("d"), "id").alias("name")).union(spark.createDataFrame([(7, "again")], "id long, name string"))
    expected = rows_of(join_dimension(df, dim, "k", select=["name"]))
    assert rows_of(join_dimension(df, dim, "k", select=["name"], broadcast_limit=0)) == expected
    assert sum(r[1] == "7" for r in expected) == 20_000


def test_a_third_of_all_records_is_spread_over_many_tasks(spark):
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in off}
    for name, value in off.items():
        spark.conf.set(name, value)
    try:
        joined = join_spread(_records(spark), spark.range(200).select(F.col("id").cast("string").alias("k")), "k")
        tasks = joined.where("k = '7'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 5_000
