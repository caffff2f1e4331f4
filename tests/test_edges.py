"""Edge cases of loads, sketches, numbers and the anomaly report."""

from __future__ import annotations

import json
import os
import sys
import uuid
from functools import partial

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tallyflow.config import table_name
from tallyflow.functions.numbers import to_double
from tallyflow.operators.sketches import heavy_hitters
from tallyflow.plans.rollups import flag_anomalies
from tallyflow.plans.textloads import load_text_table
from tallyflow.sinks.keyvalue import KeyValueTable, write_key_value

# tasks can't import this module
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_text_load_keeps_white_space_and_blank_lines(spark, scratch):
    lines = ["1\t2.5\t3\t  padded \tÄ\t\\N\tlast  ", "\t\t", "", "x\t1\t2", "2\t1\t2\ta\tb\tc\td\textra"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/files")
    loaded = load_text_table(spark, f"{scratch}/files", table_name("padded"), f"{scratch}/table").collect()
    rows = {tuple(r) for r in loaded}
    assert len(loaded) == 4
    assert (1, 2.5, 3, "  padded ", "Ä", None, "last  ") in rows
    assert (2, 1.0, 2, "a", "b", "c", "d") in rows
    assert (None,) * 7 in rows
    assert (None, 1.0, 2, None, None, None, None) in rows


def test_program_text_is_no_number(spark):
    texts = {"10d": None, "10f": None, "0x1p3": None, " 1e3 ": 1000.0, "-.5": -0.5, "Infinity": float("inf"), "inf": float("inf"), "abc": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_double("t").alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts


def test_outlier_after_five_buckets_is_flagged(spark):
    totals = [("10", f"2026-03-02 00:{5 * i:02d}:00", total) for i, total in enumerate([100.0, 104.0, 98.0, 101.0, 97.0, 900.0])]
    rows = flag_anomalies(spark.createDataFrame(totals, "dno string, bucket string, total double")).orderBy("bucket").collect()
    assert [r.flagged for r in rows] == [False] * 5 + [True]
    assert rows[5].baseline_mean == pytest.approx(100.0)


def test_sketch_refuses_shares_that_it_cannot_track(spark):
    rows = spark.range(100).select((F.col("id") % 4).cast("string").alias("k"))
    assert heavy_hitters(rows, F.col("k"), 0.2, 0.01).count() == 4
    with pytest.raises(ValueError):
        heavy_hitters(rows, F.col("k"), 1e-7, 1e-8)


def test_key_value_store_keeps_the_newest_put_by_full_key(spark, scratch):
    store = KeyValueTable(f"{scratch}/kv")
    columns = "dno string, bucket string, total double"
    store.put(spark.createDataFrame([("1", "a", 1.0), ("1", "b", 2.0), ("2", "a", 3.0)], columns), ["dno", "bucket"], "total", 0)
    for _ in range(2):  # the second time is a replay
        store.put(spark.createDataFrame([("1", "a", 9.0), ("2", "a", None)], columns), ["dno", "bucket"], "total", 1)
    held = store.read(spark, ["dno", "bucket"], "total", "double").collect()
    assert {tuple(r) for r in held} == {("1", "a", 9.0), ("1", "b", 2.0), ("2", "a", None)}


class FolderClient:
    """Client of a made-up store: puts wait in a folder of their batch until it is committed."""

    def __init__(self, folder: str):
        self.folder = folder

    def put_many(self, batch_id, items):
        os.makedirs(f"{self.folder}/waiting/{batch_id}", exist_ok=True)
        with open(f"{self.folder}/waiting/{batch_id}/{uuid.uuid4().hex}", "w") as file:
            json.dump(items, file)

    def commit(self, batch_id):
        held = self.held() | {tuple(k): v for k, v in self._waiting(batch_id)}
        with open(f"{self.folder}/held", "w") as file:
            json.dump(list(held.items()), file)

    def abort(self, batch_id):
        self._waiting(batch_id)

    def close(self):
        pass

    def _waiting(self, batch_id):
        folder = f"{self.folder}/waiting/{batch_id}"
        items = []
        for name in os.listdir(folder) if os.path.isdir(folder) else []:
            with open(f"{folder}/{name}") as file:
                items += json.load(file)
            os.remove(f"{folder}/{name}")
        return items

    def held(self):
        if not os.path.exists(f"{self.folder}/held"):
            return {}
        with open(f"{self.folder}/held") as file:
            return {tuple(k): v for k, v in json.load(file)}


def test_store_client_gets_whole_batches_or_nothing(spark, scratch):
    connect = partial(FolderClient, scratch)
    totals = spark.range(1000).select(F.col("id").cast("string").alias("key"), (F.col("id") * 1.5).alias("total")).repartition(4)
    for _ in range(2):  # the second time is a replay
        write_key_value(totals, ["key"], "total", connect, 0, batch_size=100)
    assert connect().held() == {(str(i),): i * 1.5 for i in range(1000)}
    failing = totals.select("key", F.when(F.col("key") == "77", F.raise_error(F.lit("made up for the test")).cast("double")).otherwise(0.0).alias("total"))
    with pytest.raises(Exception, match="made up for the test"):
        write_key_value(failing, ["key"], "total", connect, 1)
    assert connect().held()["5",] == 7.5 and not os.listdir(f"{scratch}/waiting/1")
