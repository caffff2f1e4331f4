"""Redelivered messages: dropped once seen, with state that grows with gaps only."""

from __future__ import annotations

import numpy as np
from conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of

from tallyflow.plans import keyed, rollups
from tallyflow.sources.topics import MESSAGE_SCHEMA
from tallyflow.streaming.deliveries import add_to_runs, first_deliveries, in_runs


def test_runs_hold_exactly_the_offsets_added():
    rng = np.random.default_rng(5)
    runs, seen = (np.empty(0, np.int64),) * 2, set()
    for _ in range(60):
        asked = np.unique(rng.integers(-20, 200, rng.integers(0, 12)))
        known = in_runs(runs, asked)
        assert known.tolist() == [int(o) in seen for o in asked]
        runs = add_to_runs(runs, asked[~known])
        seen |= set(asked.tolist())
        assert len(runs[0]) == sum(o - 1 not in seen for o in seen)


def _land(spark, folder: str, topic_offsets: list[tuple[str, int]]) -> None:
    rows = [(None, str(o).encode(), t, 0, o, None, 0) for t, o in topic_offsets]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def test_copies_of_earlier_batches_are_dropped_and_state_stays_small(spark, scratch):
    def run() -> None:
        stream = first_deliveries(spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/in"), block=1000)
        query = (stream.writeStream.format("parquet").option("path", f"{scratch}/out")
                 .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    _land(spark, f"{scratch}/in", [("a", o) for o in range(0, 3000, 2)] + [("a", 4), ("b", 4)])
    run()
    _land(spark, f"{scratch}/in", [("a", o) for o in range(3000)] + [("b", 4), ("b", 6)])
    run()
    out = spark.read.parquet(f"{scratch}/out").select("topic", "offset", "value").collect()
    assert sorted((r.topic, r.offset) for r in out) == [("a", o) for o in range(3000)] + [("b", 4), ("b", 6)]
    assert all(bytes(r.value) == str(r.offset).encode() for r in out)
    kept = spark.read.format("statestore").load(f"{scratch}/checkpoint").selectExpr("key.topic", "octet_length(value.groupState.firsts) div 8 AS runs")
    assert sorted(tuple(r) for r in kept.collect()) == [("a", 1), ("a", 1), ("a", 1), ("b", 2)]


def test_exactly_once_totals_match_their_sql(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    assert_same_rows(rows_of(rollups.rollup_exactly_once(spark, folder)), duck_rows(con, rollups.DEPARTMENT_BUCKET_TOTALS_ONCE_SQL))
    assert_same_rows(rows_of(keyed.keyed_sum_exactly_once(spark, folder)), duck_rows(con, keyed.KEY_TOTALS_EXACTLY_ONCE_SQL))
