"""Record shapes of the staff feed and helpers shared by the jobs.

One topic carries three record shapes, told apart by their field count:
employee events (5 fields), keyed amounts (3) and department members (2).
A record of any other count is not an error; it just belongs to no shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.records import parse_records
from tallyflow.sources.tables import dataset_path, load
from tallyflow.sources.topics import payload_text, read_message_files

EMPLOYEE_FIELDS = ("eno", "ename", "hdate", "sal", "dno")
KEYED_FIELDS = ("a", "b", "c")
MEMBER_FIELDS = ("dno", "ename")

MESSAGES = "topic_messages"
DEPARTMENTS = "departments"


def records_of(messages: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Records of one shape from broker rows: decoded, split, bound by name."""
    return parse_records(payload_text(messages, keep), names, text="text", keep=keep)


def employee_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return records_of(messages, EMPLOYEE_FIELDS, keep)


def keyed_amounts(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return records_of(messages, KEYED_FIELDS, keep)


def department_members(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return records_of(messages, MEMBER_FIELDS, keep)


def messages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, MESSAGES)


def messages_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic as a stream, in batches of a bounded size."""
    return read_message_files(spark, dataset_path(data_dir, MESSAGES), stream=True, max_files_per_trigger=max_files_per_trigger)


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, DEPARTMENTS)


# DuckDB SQL that states the record parsing above, used as a reference by
# tests: payloads decoded as UTF-8 (the bytes FE and FF, never valid in
# UTF-8, become U+FFFD), split at every comma with trailing empty fields
# dropped, and the field count.
PARSED_MESSAGES_SQL = r"""
parsed_messages AS (
  SELECT m.*, CASE WHEN text IS NULL THEN NULL
                   WHEN text <> '' AND regexp_replace(text, ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS f
  FROM (
    SELECT *, coalesce(try(decode(value)), decode(unhex(array_to_string(list_transform(range(0, octet_length(value)),
              lambda i: CASE WHEN substr(hex(value), 2 * i + 1, 2) IN ('FE', 'FF') THEN 'EFBFBD'
                        ELSE substr(hex(value), 2 * i + 1, 2) END), '')))) AS text
    FROM topic_messages) m
)"""

# Whole-number reading of a text id (white space ignored, fraction dropped).
WHOLE_NUMBER_SQL = r"""CASE WHEN regexp_full_match({c}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
  THEN try_cast(regexp_extract({c}, '^\s*([+-]?)([0-9]*)', 1) || coalesce(nullif(regexp_extract({c}, '^\s*([+-]?)([0-9]*)', 2), ''), '0') AS INTEGER) END"""

# Strict yyyy-MM-dd HH:mm:ss text as UTC epoch seconds.
EPOCH_SQL = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  THEN epoch(try_strptime({c}, '%Y-%m-%d %H:%M:%S'))::BIGINT END"""

# Epoch seconds floored to a bucket of {w} seconds, as text.
BUCKET_SQL = "strftime(make_timestamp(((" + EPOCH_SQL + ") - ((" + EPOCH_SQL + ") % {w} + {w}) % {w}) * 1000000), '%Y-%m-%d %H:%M:%S')"

EMPLOYEE_EVENTS_SQL = PARSED_MESSAGES_SQL + """,
emp AS (
  SELECT topic, "partition", "offset", "timestamp", f[1] AS eno, f[2] AS ename, f[3] AS hdate, f[4] AS sal, f[5] AS dno
  FROM parsed_messages WHERE len(f) = 5
)"""
