"""Joins of records to dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.numbers import whole_number
from tallyflow.operators.skew import HOT_SHARE, hot_key_hashes, is_hot, salt_of_hot

# Dimensions larger than this are joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a (static) DataFrame, without running it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast only when the plan's size estimate is within ``limit``.

    Beyond it the join stays a shuffle join, which adaptive execution may
    still turn into a broadcast once real sizes are known.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


# Stands for "no key": outside every int and smaller key type, so it never
# matches. A record key that can never be NULL keeps the optimizer from
# inferring an IS NOT NULL filter on it and pushing that filter, with the
# whole parse inlined, below the projection that computes the key once.
_NO_KEY = -(2**63)


def _record_key(key: str, key_type: str):
    return F.coalesce(whole_number(key, key_type).cast("bigint"), F.lit(_NO_KEY))


def join_dimension(
    records: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str = "id",
    select: Sequence[str] = (),
    key_type: str = "int",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Inner equi-join of text-keyed records to a dimension.

    The record's key text is read as a whole number of ``key_type`` (white
    space ignored, fraction dropped) and compared with ``dim_key``. Records
    without a match are dropped; a key repeated in the dimension multiplies
    its records. The record's own key text is kept as written; ``select``
    names dimension columns to add. A dimension beyond ``broadcast_limit``
    is shuffled, with hot keys spread over many tasks (:func:`join_spread`).
    """
    jk = "__dim_key"
    d = dim.select(F.col(dim_key).cast(key_type).cast("bigint").alias(jk), *[F.col(c) for c in select]).where(F.col(jk).isNotNull())
    r = records.withColumn(jk, _record_key(key, key_type))
    if records.isStreaming or estimated_bytes(d) <= broadcast_limit:
        return r.join(broadcast_if_small(d, broadcast_limit), jk, "inner").drop(jk)
    return join_spread(r, d, jk).drop(jk)


def join_spread(left: DataFrame, right: DataFrame, key: str, salts: int = 64, min_share: float = HOT_SHARE) -> DataFrame:
    """Inner equi-join of two large tables in which a few keys may fill much of ``left``.

    A first pass over ``left``'s keys finds those with at least ``min_share``
    of its rows. Their rows are dealt to ``salts`` groups, and only ``right``'s
    rows for these keys are copied to each group. Rows are dealt by all of
    their columns, so rows that are equal in full stay together.
    """
    hot = hot_key_hashes(left, [key], min_share)
    if not hot:
        return left.join(right, key)
    salted = left.withColumn("__salt", salt_of_hot([key], hot, salts, left.columns))
    groups = F.when(is_hot([key], hot), F.sequence(F.lit(0), F.lit(int(salts) - 1))).otherwise(F.array(F.lit(0)))
    return salted.join(right.withColumn("__salt", F.explode(groups)), [key, "__salt"]).drop("__salt")


def unmatched_records(
    records: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str = "id",
    key_type: str = "int",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Records whose key matches no dimension row (the join's silent drops)."""
    jk = "__dim_key"
    d = dim.select(F.col(dim_key).cast(key_type).cast("bigint").alias(jk)).where(F.col(jk).isNotNull())
    r = records.withColumn(jk, _record_key(key, key_type))
    return r.join(broadcast_if_small(d, broadcast_limit), jk, "left_anti").drop(jk)
