"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import functions as F

from tallyflow.functions import (
    bucket_label,
    decode_utf8,
    epoch_seconds,
    field_count,
    join_fields,
    mysql_date_format,
    parse_prefix,
    split_fields,
    whole_number,
)


def test_split_drops_trailing_empty_fields(spark):
    lines = ["a,b,,", "a,", ",b", "a,,c", ",,", "", '"a,b",c', None]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(split_fields("v")).collect()]
    assert got == [["a", "b"], ["a"], ["", "b"], ["a", "", "c"], [], [""], ['"a', 'b"', "c"], None]
    counts = [r[0] for r in df.select(field_count("v")).collect()]
    assert counts == [2, 1, 2, 3, 0, 1, 3, None]


def test_decode_replaces_bad_bytes(spark):
    df = spark.createDataFrame([(b"100030\xff\xfe,Dia",), (b"ok",), (None,)], "v binary")
    assert [r[0] for r in df.select(decode_utf8("v")).collect()] == ["100030��,Dia", "ok", None]


def test_whole_number_reads_like_a_lenient_integer_cast(spark):
    cases = {"10": 10, "10.0": 10, " 20": 20, "20 ": 20, "10.9": 10, "-0.5": 0, ".5": 0, "+5": 5,
             "1e1": None, "abc": None, "": None, ".": None, "99999999999": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", whole_number("s").alias("n")).collect())
    assert got == cases


def test_strict_utc_parse_and_buckets(spark):
    rows = ["2024-03-01 09:00:00", "2024-03-01 09:04:59", "2024-03-01 09:05:00", "2024-3-1 9:00:00",
            "2024-03-01T09:00:00", "2024-03-01 09:00:00.5", "not-a-date", "", "1969-12-31 23:59:59"]
    df = spark.createDataFrame([(x,) for x in rows], "s string")
    got = [tuple(r) for r in df.select(epoch_seconds("s"), bucket_label("s")).collect()]
    assert got[0] == (1709283600, "2024-03-01 09:00:00")
    assert got[1] == (1709283899, "2024-03-01 09:00:00")
    assert got[2] == (1709283900, "2024-03-01 09:05:00")
    assert all(g == (None, None) for g in got[3:8])
    # floored, not truncated, before 1970
    assert got[8] == (-1, "1969-12-31 23:55:00")


def test_parse_utc_ignores_session_zone(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    df = other.createDataFrame([("2024-03-01 09:00:00",)], "s string")
    assert df.select(epoch_seconds("s"), bucket_label("s")).first() == (1709283600, "2024-03-01 09:00:00")


def test_parse_prefix_takes_two_fields_and_fails_on_short_lines(spark):
    ok = spark.createDataFrame([("ann,30",), ("bo,41,extra",)], "value string")
    assert [tuple(r) for r in parse_prefix(ok, ["name", "age"]).collect()] == [("ann", "30"), ("bo", "41")]
    bad = spark.createDataFrame([("ann,30",), ("cy",)], "value string")
    try:
        parse_prefix(bad, ["name", "age"]).collect()
    except Exception as e:
        assert "fewer than 2 fields" in str(e)
    else:
        raise AssertionError("a short line must fail the load")


def test_join_fields_keeps_null_in_place(spark):
    df = spark.createDataFrame([(10, "sales"), (260, None)], "id int, name string")
    assert [r[0] for r in df.select(join_fields(["id", "name"])).collect()] == ["10,sales", "260,"]


def _mysql_week_sunday(d: dt.date) -> int:
    first = dt.date(d.year, 1, 1)
    first_sunday = first + dt.timedelta(days=(6 - first.weekday()) % 7)
    return 0 if d < first_sunday else (d - first_sunday).days // 7 + 1


def _mysql_week_monday4(d: dt.date) -> int:
    first = dt.date(d.year, 1, 1)
    # week 1 is the first Monday-based week with at least 4 days in the year
    start = first - dt.timedelta(days=first.weekday())
    if first.weekday() > 3:
        start += dt.timedelta(days=7)
    return 0 if d < start else (d - start).days // 7 + 1


def test_mysql_patterns_against_a_brute_force_calendar(spark):
    days = [dt.date(1995, 1, 1) + dt.timedelta(days=i) for i in range(0, 36 * 366, 3)]
    secs = [calendar.timegm(d.timetuple()) + 13 * 3600 + 5 * 60 + 7 for d in days]
    df = spark.createDataFrame([(s,) for s in secs], "s long")
    pattern = "%Y %y %M %b %m %c %d %e %j %W %a %H %k %h %I %l %i %S %s %p %r %T %D %w %U %u %%"
    got = [r[0] for r in df.select(mysql_date_format(F.col("s"), pattern)).collect()]
    for d, text in zip(days, got):
        suffix = "th" if 11 <= d.day % 100 <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(d.day % 10, "th")
        expected = " ".join([
            f"{d.year:04d}", f"{d.year % 100:02d}", d.strftime("%B"), d.strftime("%b"), f"{d.month:02d}", str(d.month),
            f"{d.day:02d}", str(d.day), f"{d.timetuple().tm_yday:03d}", d.strftime("%A"), d.strftime("%a"),
            "13", "13", "01", "01", "1", "05", "07", "07", "PM", "01:05:07 PM", "13:05:07", f"{d.day}{suffix}",
            str((d.weekday() + 1) % 7), f"{_mysql_week_sunday(d):02d}", f"{_mysql_week_monday4(d):02d}", "%",
        ])
        assert text == expected, (d, text, expected)
