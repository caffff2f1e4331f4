"""Sums per key and per time bucket, plain or salted against hot keys.

All sums are ordinary ``groupBy`` aggregates, so Spark computes partial
sums in every map task before the shuffle; only one row per group and task
crosses the network, however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.calendar import mysql_date_format
from tallyflow.functions.numbers import to_double
from tallyflow.functions.times import EVENT_TIME_FORMAT, bucket_start, epoch_seconds, format_utc
from tallyflow.operators.skew import HOT_SHARE, hot_key_hashes, salt_of_hot


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(value: Column | str, as_type: str = "double") -> Column:
    """Text amount read as ``as_type`` (double, or a decimal for exact sums)."""
    if as_type == "double":
        return to_double(value)
    return _col(value).try_cast(as_type)


def keyed_sum(df: DataFrame, keys: Sequence[str], value: str, as_type: str = "double", name: str = "total") -> DataFrame:
    """Sum of a text amount per key, over every row given.

    Unreadable amounts are ignored; a key with none readable has a NULL total.
    """
    return df.groupBy(*keys).agg(F.sum(amount(value, as_type)).cast("double").alias(name))


def with_bucket(df: DataFrame, time: str, width: int = 300, fmt: str = EVENT_TIME_FORMAT, name: str = "bucket") -> DataFrame:
    """Add the text start of each record's ``width``-second event-time bucket.

    The time is parsed once into a column of its own and the bucket start
    is derived from it in a following projection: the optimizer keeps a
    projection whose column is used several times, so the parse is not
    repeated for every use.
    """
    return (
        df.withColumn("__event_s", epoch_seconds(time, fmt))
        .withColumn("__bucket_s", bucket_start("__event_s", width))
        .withColumn(name, format_utc("__bucket_s"))
        .drop("__event_s", "__bucket_s")
    )


def bucketed_sum(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    width: int = 300,
    fmt: str = EVENT_TIME_FORMAT,
    as_type: str = "double",
) -> DataFrame:
    """Sum per key and tumbling event-time bucket (``bucket`` text, ``total``).

    Unreadable times form a NULL bucket, still reported. Late records simply
    update their old bucket.
    """
    return keyed_sum(with_bucket(df, time, width, fmt), [*keys, "bucket"], value, as_type)


def salted_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    salts: int = 16,
    salt_by: Sequence[str] | None = None,
    as_type: str = "double",
    min_share: float = HOT_SHARE,
) -> DataFrame:
    """:func:`keyed_sum` with the hot keys spread over ``salts`` sub-groups.

    A first pass finds the keys with at least ``min_share`` of the rows. If
    there are none, this is the plain sum. Otherwise hot keys are grouped by
    key and salt, and a second level merges the partial totals; every other
    key is one group from the start. The salt is a hash of ``salt_by``
    (default: all columns), so it is stable when a task is repeated.
    """
    hot = hot_key_hashes(df, keys, min_share)
    if not hot:
        return keyed_sum(df, keys, value, as_type)
    salt = salt_of_hot(keys, hot, salts, list(salt_by) if salt_by else df.columns)
    part = df.withColumn("__salt", salt).groupBy(*keys, "__salt").agg(F.sum(amount(value, as_type)).alias("__part"))
    return part.groupBy(*keys).agg(F.sum("__part").cast("double").alias("total"))


def calendar_sum(
    df: DataFrame,
    seconds: Column | str,
    pattern: str,
    value: Column | str,
    period: str = "period",
) -> DataFrame:
    """Row count and sum per calendar period named by a MySQL date pattern.

    ``seconds`` are epoch seconds (NULL gives a NULL period, still
    reported); ``value`` is a numeric column whose NULLs are ignored.
    """
    return (
        df.select(mysql_date_format(_col(seconds), pattern).alias(period), _col(value).alias("__v"))
        .groupBy(period)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("__v").cast("double").alias("revenue"))
    )
