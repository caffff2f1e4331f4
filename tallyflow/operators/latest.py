"""Newest row per key, computed as a mergeable aggregate.

"Keep each key's newest row" is usually written as ``row_number()`` over a
window partitioned by the key. That sorts every key's rows inside one task,
so a hot key holding a large share of the data stalls a single task. Here
the ordering is folded into one struct whose natural ascending order is the
requested order, and the first row is the ``min`` of that struct: a plain
aggregate with map-side partial results, whose cost per key stays constant
however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Order = Sequence[tuple[str, str]]


def _descending_key(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return -c.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        # Byte-wise complement of the hex digits, closed by a marker that sorts
        # after every hex digit: ascending order of this key is descending
        # byte order of the value, prefixes included.
        return F.concat(F.translate(F.hex(c), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))
    raise TypeError(f"cannot order {dtype} descending")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    ``order`` is a list of ``(column, "asc" | "desc")``; ascending puts NULL
    first and descending puts NULL last, as Spark's sort does. Rows tied on
    every order column must be interchangeable (e.g. redelivered copies).
    ``columns`` are the columns to return besides the keys (default: all).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    payload = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    sort_parts: list[Column] = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        if direction.lower() == "desc":
            sort_parts.append(c.isNull().alias(f"__n{i}"))
            sort_parts.append(_descending_key(c, types[name]).alias(f"__k{i}"))
        else:
            sort_parts.append(c.alias(f"__k{i}"))
    packed = F.struct(*sort_parts, *[F.col(c).alias(f"__v_{c}") for c in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.__v_{c}").alias(c) for c in payload])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    deleted: Column | str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Log compaction as a table operator: each key's newest row.

    ``order`` columns are compared descending, in turn. When ``deleted`` is
    given (a boolean column, or the name of a column whose NULL marks a
    tombstone), keys whose newest row is deleted are dropped.
    """
    cols = list(columns if columns is not None else df.columns)
    flag = None
    if deleted is not None:
        flag = "__deleted"
        expr = F.col(deleted).isNull() if isinstance(deleted, str) else deleted
        df = df.withColumn(flag, expr)
        cols = cols + [flag]
    out = first_per_key(df, keys, [(c, "desc") for c in order], cols)
    if flag:
        out = out.where(~F.col(flag)).drop(flag)
    return out
