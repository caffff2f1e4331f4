"""Approximate and top-k jobs against exact computations on the same data."""

from __future__ import annotations

import math

from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from tallyflow.functions import decode_utf8, to_double
from tallyflow.plans import employees, rollups, topic_audit
from tallyflow.plans.common import employee_events, messages_batch


def test_heavy_hitters_report_every_key_above_the_share(spark):
    folder = data_dir("sf0.01")
    m = messages_batch(spark, folder)
    n = m.count()
    exact = {r[0]: r[1] for r in m.where(F.col("key").isNotNull()).groupBy(decode_utf8("key")).count().collect()}
    got = {r[0]: r[1] for r in topic_audit.heavy_hitter_keys_approx(spark, folder, 0.01).collect()}
    for k, c in exact.items():
        if c / n >= 0.01:
            assert k in got
        if c / n < 0.009:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * n


def test_hot_keys_are_the_exact_top_k(spark):
    folder = data_dir("sf0.01")
    m = messages_batch(spark, folder)
    n = m.count()
    counts = sorted(((r[1], r[0]) for r in m.where(F.col("key").isNotNull()).groupBy("key").count().collect()), key=lambda t: (-t[0], t[1]))
    top = rows_of(topic_audit.hot_key_report(spark, folder, 5))
    expected = sorted([(i + 1, bytes(k).decode("utf-8", "replace"), c, c / n) for i, (c, k) in enumerate(counts[:5])], key=repr)
    assert [t[:3] for t in top] == [t[:3] for t in expected]


def test_distinct_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = dict(rows_of(employees.dept_distinct_employees(spark, folder)))
    approx = dict(rows_of(employees.dept_distinct_employees_approx(spark, folder)))
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    ev = employee_events(messages_batch(spark, folder)).select("dno", to_double("sal").alias("s")).where(F.col("s").isNotNull())
    values: dict[str, list[float]] = {}
    for dno, s in ev.collect():
        values.setdefault(dno, []).append(s)
    for dno, p50, p90, p99 in employees.salary_quantiles_approx(spark, folder).collect():
        xs = sorted(values[dno])
        n = len(xs)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_streamed_flagship_equals_batch(spark):
    folder = data_dir("sf0.001")
    assert rows_of(rollups.dept_salary_rollup(spark, folder)) == rows_of(rollups.dept_salary_rollup_batch(spark, folder))
