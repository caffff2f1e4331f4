"""Hot keys: found first with a sketch, then spread over several tasks.

A key is hot when it holds at least a given share of the rows, so there are
at most a few hundred of them, whatever the size of the data. Only their
rows get a salt; all other keys stay in one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.sketches import heavy_hitters

HOT_SHARE = 0.01


def hot_key_hashes(df: DataFrame, keys: Sequence[str], min_share: float = HOT_SHARE) -> list[int]:
    """Hashes of the keys that hold at least ``min_share`` of the rows.

    One pass over the key columns. At most ``2 / min_share`` hashes reach
    the driver. NULL is a key like any other.
    """
    found = heavy_hitters(df, F.xxhash64(*keys), min_share, tolerance=min_share / 2)
    return sorted(r["item"] for r in found.collect())


def is_hot(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Whether a row's key is among the ``hot`` hashes."""
    return F.xxhash64(*keys).isin(list(hot)) if hot else F.lit(False)


def salt_of_hot(keys: Sequence[str], hot: Sequence[int], salts: int, salt_by: Sequence[str]) -> Column:
    """A salt below ``salts`` for rows of hot keys, 0 for all others.

    It is a hash of ``salt_by``, so a row keeps its salt when a task is repeated.
    """
    return F.when(is_hot(keys, hot), F.pmod(F.xxhash64(*salt_by), F.lit(int(salts)))).otherwise(F.lit(0)).cast("int")
