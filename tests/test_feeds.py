"""Configured stream jobs: restarts, replays and small made-up feeds."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of
from test_streaming import Renovating, write_messages

from tallyflow.plans import orders, pipeline


@pytest.mark.parametrize(
    "job, sql",
    [
        (pipeline.running_tasks_restart, pipeline.RUNNING_TASKS_SQL),
        (orders.region_revenue_stream, orders.REGION_REVENUE_SQL),
    ],
)
def test_job_matches_reference_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same_rows(rows_of(job(spark, folder)), duck_rows(duck(folder), sql))


def _landed(spark, table, folder, scratch):
    """A table as three files, and a folder that first holds only one of them."""
    spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/all")
    files = sorted(glob.glob(f"{scratch}/all/part-*"))
    os.makedirs(f"{scratch}/landed")
    shutil.copy(files[0], f"{scratch}/landed")
    return files[1:], f"{scratch}/landed"


@pytest.mark.parametrize(
    "job, table, source",
    [
        (pipeline.running_tasks_restart, "topic_messages", "messages_path"),
        (orders.region_revenue_stream, "orders", "orders_path"),
    ],
)
def test_restarted_job_neither_loses_nor_repeats(spark, scratch, job, table, source):
    folder = data_dir("sf0.001")
    rest, landed = _landed(spark, table, folder, scratch)
    options = {"storage_root": f"{scratch}/run", source: landed}
    partly = rows_of(job(spark, folder, **options))
    for file in rest:
        shutil.copy(file, landed)
    whole = rows_of(job(spark, folder, **options))
    assert partly != whole
    assert_same_rows(whole, rows_of(job(spark, folder)))


def test_configured_job_uses_departments_changed_between_batches(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    for name in set(os.listdir(folder)) - {"departments.parquet"}:
        os.symlink(f"{folder}/{name}", f"{scratch}/{name}")
    table = lambda name: spark.createDataFrame([(10, name)], "id int, name string").write.mode("overwrite").parquet(f"{scratch}/departments.parquet")
    table("sales")
    for i in range(2):
        write_messages(f"{scratch}/in", f"m{i}.parquet", ["10,ann", "not a record"], first_offset=2 * i)
    monkeypatch.setattr(Renovating, "change", staticmethod(lambda: table("labs")))
    monkeypatch.setattr(Renovating, "last", "dept_member_counts")
    monkeypatch.setattr(Renovating, "done", False)
    monkeypatch.setattr(pipeline, "BatchFolderWriter", Renovating)
    counts = pipeline.configured_batches(spark, scratch, f"{scratch}/in", task_ids=(3,)).filter("res_table = 'dept_member_counts'")
    assert rows_of(counts.select("dno", "records")) == [("labs", 1), ("sales", 1)]


def test_delivered_counts_are_computed_once_per_batch(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    for name in set(os.listdir(folder)) - {"sql_steps.parquet"}:
        os.symlink(f"{folder}/{name}", f"{scratch}/{name}")
    step = (4, "select dno, count(seen(eno)) as events from emp group by dno", "dept_event_counts", 3, 1)
    spark.createDataFrame([step], "id int, spark_sql string, res_table string, res_save_type int, position int").write.parquet(f"{scratch}/sql_steps.parquet")
    # made-up employee events
    write_messages(f"{scratch}/in", "m.parquet", [f"{i},ann,2024-03-01 09:00:00,5,10" for i in range(3)] + ["not a record"])
    calls, session = spark.sparkContext.accumulator(0), pipeline.sql_session(spark)
    session.udf.register("seen", lambda x: calls.add(1) or x, "string")
    monkeypatch.setattr(pipeline, "sql_session", lambda _: session)
    counts = pipeline.configured_batches(spark, scratch, f"{scratch}/in", task_ids=(4,))
    assert rows_of(counts) == [(4, "dept_event_counts", "10", None, 3)]
    assert calls.value == 3
