"""Settlement and department history on small rows with expected values, and against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of

from tallyflow.plans import billing, employees


@pytest.mark.parametrize(
    "job, sql",
    [
        (billing.provider_settlement, billing.PROVIDER_SETTLEMENT_SQL),
        (employees.employee_department_history, employees.EMPLOYEE_DEPARTMENT_HISTORY_SQL),
    ],
)
def test_report_matches_reference_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same_rows(rows_of(job(spark, folder)), duck_rows(duck(folder), sql))


def test_settlement_refunds_all_but_the_earliest_charge(spark):
    rows = [
        ("o1", "20260302100000", "t1", " 300 ", "0", "p"),
        ("o1", "20260302100000", "t1", " 300 ", "0", "p"),  # a copy
        ("o1", "20260401100000", "t0", "150", "0", "p"),
        ("o1", "20260302100000", None, "200", "0", None),
        ("o2", "not a time", "t2", "50", "0", "p"),
        ("o3", "20260302100000", "t3", "N/A", "0", "p"),
        ("o4", "20260302100000", "t4", "100", "E1", "p"),
    ]
    records = spark.createDataFrame(rows, "order_id string, request_time string, trace_unique_id string, realdeductprice string, return_code string, sp_id string")
    assert rows_of(billing.settle_providers(records)) == sorted(
        [("p", "2026-03", 1, 3.0, 0, 0.0), ("p", "2026-04", 0, 0.0, 1, 1.5), (None, "2026-03", 0, 0.0, 1, 2.0), ("p", None, 1, 0.5, 0, 0.0)], key=repr
    )


def test_department_periods_join_up_over_days(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    text = lambda day, hour: at(day, hour).strftime("%Y-%m-%d %H:%M:%S")
    moves = [("1", 2, 9, "10"), ("1", 2, 12, " 10"), ("1", 3, 9, "10.5"), ("1", 5, 9, "10"), ("1", 5, 11, "20"), ("1", 6, 8, "20"), ("1", 7, 8, "10"), ("2", 2, 9, "7"), ("2", 2, 10, "x")]
    rows = [(eno, text(d, h), dno, at(9, 0), "t", 0, i) for i, (eno, d, h, dno) in enumerate(moves)]
    rows.append(("2", text(2, 9), "8", at(10, 0), "t", 0, 0))  # newer, for the same event time
    rows.append(("2", "2026-02-30 09:00:00", "9", at(10, 0), "t", 0, 1))
    events = spark.createDataFrame(rows, "eno string, hdate string, dno string, timestamp timestamp, topic string, partition int, offset long")
    assert rows_of(employees.department_periods(events)) == sorted(
        [("1", 10, at(2, 9), at(5, 11)), ("1", 20, at(5, 11), at(7, 8)), ("1", 10, at(7, 8), None), ("2", 8, at(2, 9), None)], key=repr
    )
