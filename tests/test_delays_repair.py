"""Processing delays per consumer group, and the repair of quarantined records."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of
from pyspark.sql import functions as F

from tallyflow.operators.delays import lower_medians, processing_times
from tallyflow.plans import topic_audit


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_delay_report_matches_its_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(topic_audit.processing_delay_report(spark, folder)), duck_rows(duck(folder), topic_audit.PROCESSING_DELAY_REPORT_SQL))


def test_first_commit_beyond_a_message_is_found_across_blocks(spark):
    rng = random.Random(3)
    at = lambda s: dt.datetime(2024, 3, 1) + dt.timedelta(seconds=s)
    messages = [("t", p, o, at(o)) for p in (0, 1) for o in range(-5, 60) if rng.random() < 0.7]
    commits = [(g, "t", p, rng.randrange(-5, 55), at(rng.randrange(500))) for g in "ab" for p in (0, 1) for _ in range(9)]
    m = spark.createDataFrame(messages + messages[:7], "topic string, partition int, offset long, timestamp timestamp")
    c = spark.createDataFrame(commits + commits[:5], "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    expected = sorted(
        (g, p, o, min((x[4] for x in commits if x[0] == g and x[2] == p and x[3] > o), default=None) or dt.datetime.max)
        for g in "ab" for _, p, o, _ in messages
    )
    for block in (4, 1000):
        got = processing_times(m, c, block).collect()
        assert sorted((r.group_id, r.partition, r.offset, r.processed_at or dt.datetime.max) for r in got) == expected


def test_tasks_sort_a_bounded_number_of_blocks(spark):
    messages = spark.range(4000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp")
    commits = spark.createDataFrame([("a", "t", 0, 3000, dt.datetime(2024, 3, 1))], "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    tasks = processing_times(messages, commits, 10).groupBy(F.spark_partition_id()).count()
    assert tasks.agg(F.max("count")).first()[0] < 400


def test_lower_medians_equal_a_sort(spark):
    rng = random.Random(4)
    values = [(k, rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 12)), rng.randrange(1, 4)) for k in "abc" for _ in range(301)]
    counts = spark.createDataFrame([*values, ("a", None, 9)], "k string, v long, n long")
    for k, median in lower_medians(counts, ["k"], "v", "n").collect():
        every = sorted(v for key, v, n in values if key == k for _ in range(n))
        assert median == every[(len(every) + 1) // 2 - 1]
