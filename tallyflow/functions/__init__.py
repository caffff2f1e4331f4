"""Column expressions shared by every job."""

from tallyflow.functions.calendar import mysql_date_format
from tallyflow.functions.numbers import to_double, to_major_units, whole_number
from tallyflow.functions.records import (
    bind_fields,
    decode_utf8,
    field_count,
    is_valid_utf8,
    join_fields,
    parse_prefix,
    parse_records,
    prefix_label,
    split_every,
    split_fields,
)
from tallyflow.functions.times import (
    bucket_label,
    bucket_start,
    epoch_seconds,
    floor_timestamp,
    format_utc,
    lateness_seconds,
    parse_utc,
    utc_date,
)

__all__ = [
    "bind_fields", "bucket_label", "bucket_start", "decode_utf8", "epoch_seconds", "field_count",
    "floor_timestamp", "format_utc", "is_valid_utf8", "join_fields", "lateness_seconds",
    "mysql_date_format", "parse_prefix", "parse_records", "parse_utc", "prefix_label",
    "split_every", "split_fields", "to_double", "to_major_units", "utc_date", "whole_number",
]
