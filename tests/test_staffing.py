"""The daily staffing table."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of

from tallyflow.plans import employees
from tallyflow.sources.topics import MESSAGE_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_snapshot_matches_its_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(employees.department_daily_snapshot(spark, folder)), duck_rows(duck(folder), employees.DEPARTMENT_DAILY_SNAPSHOT_SQL))


def test_moves_gaps_and_very_large_salaries(spark, scratch):
    # made-up staff records: a moves and returns, b's typing error leaves no trace in the payroll
    records = ["a,A,2024-01-01 08:00:00,0.1,1", "b,B,2024-01-01 09:00:00,1e300,1", "b,B,2024-01-03 09:00:00,0.2,1",
               "a,A,2024-01-05 08:00:00,0.3,2", "a,A,2024-01-05 09:00:00,0.4,1", "a,A,2024-01-07 09:00:00,5,2", "b,B,bad,1,1", "c,C,2024-01-09 09:00:00,NaN,1"]
    now = dt.datetime(2024, 2, 1)
    rows = [(None, r.encode(), "t", 0, i, now, 0) for i, r in enumerate(records)] * 2
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/topic_messages.parquet")
    day = lambda n: dt.date(2024, 1, n)
    assert rows_of(employees.department_daily_snapshot(spark, scratch)) == [
        (day(1), 1, 2, 1e300, 2, 0), (day(3), 1, 2, 0.3, 0, 0), (day(5), 1, 2, 0.6, 0, 0), (day(7), 1, 1, 0.2, 0, 1), (day(7), 2, 1, 5.0, 1, 0),
    ]
