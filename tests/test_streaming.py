"""Streams over small hand-made message files: restarts, late data, replays."""

from __future__ import annotations

import datetime as dt
import os
import re
import signal
import subprocess
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import rows_of
from pyspark.errors import StreamingQueryException

from tallyflow.plans import rollups
from tallyflow.plans.rollups import TOTALS_SCHEMA, department_bucket_totals
from tallyflow.sources.topics import read_message_files
from tallyflow.streaming import changelog
from tallyflow.streaming.changelog import BatchFolderWriter, Totals, current_from_changelog, read_changelog
from tallyflow.streaming.merge import KeyedSnapshotTable
from tallyflow.streaming.runner import StopRequests, run_planned, run_until_caught_up

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def write_messages(folder: str, name: str, lines: list[str | None], first_offset: int = 0, partition: int = 0) -> None:
    """Land made-up payload lines as one message file in the broker row layout."""
    os.makedirs(folder, exist_ok=True)
    n = len(lines)
    table = pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array([None if v is None else v.encode() for v in lines], pa.binary()),
        "topic": pa.array(["staff-feed"] * n),
        "partition": pa.array([partition] * n, pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
        "timestamp": pa.array([T0 + dt.timedelta(seconds=i) for i in range(n)], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    pq.write_table(table, os.path.join(folder, name))


BATCH_0 = [
    "1,ann,2024-03-01 09:00:00,100,10",
    "2,bo,2024-03-01 09:04:59,50.5,10",
    "3,cy,2024-03-01 09:05:00,7,10",
    "4,di,2024-03-01 09:01:00,9,99",
    "5,ed,2024-03-01 09:01:00,abc,20",
    "6,flo,not-a-date,3,20",
    "7,gil,2024-03-01 09:01:00,4,",
]
LATE = ["8,hal,2024-03-01 09:02:00,10,10,,"]


def _dim(spark):
    return spark.createDataFrame([(10, "sales"), (20, "ops")], "id int, name string")


def _run(spark, folder, checkpoint, log):
    stream = read_message_files(spark, folder, stream=True, max_files_per_trigger=1)
    totals = department_bucket_totals(stream, _dim(spark))
    sink = BatchFolderWriter(log, query_id="q")
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def test_running_totals_keep_their_state_in_few_partitions(spark, scratch):
    write_messages(f"{scratch}/in", "b0.parquet", BATCH_0)
    write_messages(f"{scratch}/in", "b1.parquet", LATE, first_offset=7)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        plan = lambda: department_bucket_totals(read_message_files(spark, f"{scratch}/in", True, 1), _dim(spark))
        totals = rollups.deliver_totals(spark, scratch, plan, "few_partitions", storage_root=f"{scratch}/run")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(name.isdigit() for name in os.listdir(f"{scratch}/run/checkpoint/state/0")) == rollups.TOTALS_PARTITIONS
    assert ("10", "2024-03-01 09:00:00", 160.5) in rows_of(totals)


def test_rollup_restart_and_late_record(spark, scratch):
    incoming, ckpt, log = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/log"
    write_messages(incoming, "b0.parquet", BATCH_0)
    _run(spark, incoming, ckpt, log)
    first = read_changelog(spark, log, TOTALS_SCHEMA).where("batch_id = 0").select("dno", "bucket", "total")
    assert rows_of(first) == sorted([
        ("10", "2024-03-01 09:00:00", 150.5),
        ("10", "2024-03-01 09:05:00", 7.0),
        ("20", "2024-03-01 09:00:00", None),
        ("20", None, 3.0),
    ], key=repr)
    # restart from the same checkpoint after a late record lands
    write_messages(incoming, "b1.parquet", LATE, first_offset=7)
    _run(spark, incoming, ckpt, log)
    second = read_changelog(spark, log, TOTALS_SCHEMA).where("batch_id = 1").select("dno", "bucket", "total")
    assert rows_of(second) == [("10", "2024-03-01 09:00:00", 160.5)]
    current = current_from_changelog(read_changelog(spark, log, TOTALS_SCHEMA), ["dno", "bucket"])
    assert ("10", "2024-03-01 09:00:00", 160.5) in rows_of(current)
    assert len(rows_of(current)) == 4


def test_any_batching_gives_the_batch_answer(spark, scratch):
    lines = BATCH_0 + LATE + ["9,ivy,2024-03-01 10:00:00,1e2,20", "10,jo,2024-03-01 10:00:01, 5 ,10.0", None, ""]
    one, many = f"{scratch}/one", f"{scratch}/many"
    write_messages(one, "all.parquet", lines)
    for i, line in enumerate(lines):
        write_messages(many, f"m{i:02d}.parquet", [line], first_offset=i)
    _run(spark, one, f"{scratch}/c1", f"{scratch}/l1")
    _run(spark, many, f"{scratch}/c2", f"{scratch}/l2")
    a = current_from_changelog(read_changelog(spark, f"{scratch}/l1", TOTALS_SCHEMA), ["dno", "bucket"])
    b = current_from_changelog(read_changelog(spark, f"{scratch}/l2", TOTALS_SCHEMA), ["dno", "bucket"])
    batch = department_bucket_totals(read_message_files(spark, one, stream=False), _dim(spark))
    assert rows_of(a) == rows_of(b) == rows_of(batch)
    assert ("10.0", "2024-03-01 10:00:00", 5.0) in rows_of(batch)
    assert ("20", "2024-03-01 10:00:00", 100.0) in rows_of(batch)


def test_keyed_snapshot_merge_is_replay_safe_and_order_based(spark, scratch):
    table = KeyedSnapshotTable(f"{scratch}/t", ["k"], ["ts"], ["k", "v", "ts"])
    b0 = spark.createDataFrame([("a", "old", 1), ("b", "x", 5)], "k string, v string, ts int")
    b1 = spark.createDataFrame([("a", "new", 3), ("b", "stale", 2)], "k string, v string, ts int")
    table.merge(b0, 0)
    table.merge(b1, 1)
    table.merge(b1, 1)  # replayed batch
    assert rows_of(table.read(spark)) == [("a", "new", 3), ("b", "x", 5)]


def test_stop_between_batches_leaves_the_backlog(spark, scratch):
    """Another process stops a stream with a backlog; the batch in flight finishes and a restart reads the rest once."""
    for i in range(5):
        write_messages(f"{scratch}/in", f"m{i}.parquet", [f"{i}"], first_offset=i)
    os.makedirs(f"{scratch}/requests")
    seen: list[int] = []

    def sink(batch, batch_id):
        if batch_id == 1:
            subprocess.run(["touch", f"{scratch}/requests/please"], check=True)
        seen.extend(r.offset for r in batch.select("offset").collect())

    plan = lambda: read_message_files(spark, f"{scratch}/in", True, 1)
    run_planned(plan, sink, f"{scratch}/checkpoint", stop=StopRequests(spark, f"{scratch}/requests"))
    assert sorted(seen) == [0, 1]
    run_planned(plan, sink, f"{scratch}/checkpoint", stop=StopRequests(spark, f"{scratch}/requests"))
    assert sorted(seen) == list(range(5))


def test_idle_stream_stops_at_shutdown(spark, scratch):
    write_messages(f"{scratch}/in", "m.parquet", ["1"])
    before = signal.getsignal(signal.SIGTERM)
    stop = StopRequests(spark, f"{scratch}/requests")
    stop.at_shutdown()
    try:
        threading.Timer(8, os.kill, [os.getpid(), signal.SIGTERM]).start()
        rows = []
        run_planned(lambda: read_message_files(spark, f"{scratch}/in", True), lambda batch, _: rows.extend(batch.collect()), f"{scratch}/c", stop=stop, every="1 second")
        assert len(rows) == 1
    finally:
        signal.signal(signal.SIGTERM, before)


class Renovating(BatchFolderWriter):
    """Changes the departments once, after the first batch of the query named ``last``."""

    last, change, done = "", staticmethod(lambda: None), False

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if self.query_id.endswith(self.last) and not Renovating.done:
            Renovating.done = True
            self.change()


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_rollup_uses_departments_changed_between_batches(spark, scratch, monkeypatch, mode):
    lines = ["1,ann,2024-03-01 09:00:00,100,10", "2,bo,2024-03-01 09:00:00,7,30"]
    for i in range(2):
        write_messages(f"{scratch}/topic_messages.parquet", f"m{i}.parquet", lines, first_offset=2 * i)
    table = f"{scratch}/departments.parquet"
    _dim(spark).write.parquet(table)
    new = spark.createDataFrame([(30, "labs")], "id int, name string")
    monkeypatch.setattr(Renovating, "change", staticmethod(lambda: new.write.mode(mode).parquet(table)))
    monkeypatch.setattr(Renovating, "done", False)
    monkeypatch.setattr(changelog, "BatchFolderWriter", Renovating)
    totals = rollups.dept_salary_rollup(spark, scratch, max_files_per_trigger=1)
    # totals delivered before the change stay; the second batch knows department 30, and 10 only if it was kept
    assert rows_of(totals) == [("10", "2024-03-01 09:00:00", 200.0 if mode == "append" else 100.0), ("30", "2024-03-01 09:00:00", 7.0)]


def test_failing_stream_is_not_repeated(spark, scratch):
    write_messages(f"{scratch}/in", "m.parquet", ["1"])
    calls = []

    def sink(batch, batch_id):
        calls.append(batch_id)
        raise ValueError("made up for the test")

    with pytest.raises(StreamingQueryException):
        run_planned(lambda: read_message_files(spark, f"{scratch}/in", True), sink, f"{scratch}/c", version=lambda: 1)
    assert calls == [0]


def test_totals_are_read_from_a_snapshot_and_newer_batches(spark, scratch):
    totals = Totals(f"{scratch}/log", "q", "k STRING, total DOUBLE", ["k"], every=3)
    assert totals.current(spark).count() == 0
    for n in range(8):
        for value in (-1.0, float(n)):  # the second time is a replay
            totals(spark.createDataFrame([("all", value), (f"k{n % 4}", value)], "k string, total double"), n)
    assert rows_of(totals.current(spark)) == [("all", 7.0), ("k0", 4.0), ("k1", 5.0), ("k2", 6.0), ("k3", 7.0)]
    read = {re.search("(batch_id|upto)=[0-9]+", file)[0] for file in totals.current(spark).inputFiles()}
    assert read == {"upto=5", "batch_id=6", "batch_id=7"}


def test_watermarked_totals_parse_each_record_once(spark, scratch, capsys):
    write_messages(f"{scratch}/in", "a.parquet", BATCH_0)
    rollups.watermarked_bucket_totals(read_message_files(spark, f"{scratch}/in"), _dim(spark)).explain()
    assert capsys.readouterr().out.count("gettimestamp(") == 1


def test_watermarked_totals_leave_out_unreadable_times_and_late_records(spark, scratch):
    for i, lines in enumerate([BATCH_0, ["6,flo,not-a-date,3,20"], ["9,ida,2024-03-01 10:00:00,1,10"], ["9,ida,2024-03-01 10:00:00,1,10"], LATE]):
        write_messages(f"{scratch}/in", f"{i}.parquet", lines)
        os.utime(f"{scratch}/in/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    pq.write_table(pa.table({"id": pa.array([10, 20], pa.int32()), "name": ["sales", "ops"]}), f"{scratch}/departments.parquet")
    totals = rollups.rollup_watermarked(spark, scratch, messages=read_message_files(spark, f"{scratch}/in", True, 1))
    assert rows_of(totals) == [
        ("10", "2024-03-01 09:00:00", 150.5), ("10", "2024-03-01 09:05:00", 7.0), ("10", "2024-03-01 10:00:00", 2.0), ("20", "2024-03-01 09:00:00", None),
    ]
