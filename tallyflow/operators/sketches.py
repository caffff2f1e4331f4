"""Approximate aggregates with bounded memory: heavy hitters, distinct counts
and quantiles. All are mergeable sketches, built per task and merged after
the shuffle, so memory per group stays fixed however large the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Spark's limit on the items that one frequent-items sketch tracks.
MOST_TRACKED = 1_000_000


def heavy_hitters(df: DataFrame, item: Column, min_share: float = 0.01, tolerance: float = 0.001, max_tracked: int = 16384) -> DataFrame:
    """Items whose share of all rows is at least ``min_share`` (approximately).

    A frequent-items sketch tracking at least ``max_tracked`` items, and twice
    as many as can have such a share, estimates counts
    within a small fraction of the row count; every item with a true share
    of ``min_share`` or more is reported, none with a share below
    ``min_share - tolerance``. NULL items are not counted, but their rows
    count towards the total.
    """
    k = max(1, int(math.ceil(1.0 / max(min_share - tolerance, 1e-9))))
    tracked = max(max_tracked, 2 * k)
    if tracked > MOST_TRACKED:
        raise ValueError(f"min_share - tolerance is too small: {k} items may pass, and a sketch tracks {MOST_TRACKED // 2} safely")
    cut = min_share - tolerance / 2.0
    staged = df.select(item.alias("__item"))
    sk = staged.agg(
        F.expr(f"approx_top_k(__item, {k}, {tracked}) FILTER (WHERE __item IS NOT NULL)").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    exploded = sk.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").alias("item"), F.col("t.count").cast("bigint").alias("rows"), "n"
    )
    return exploded.where(F.col("rows") >= F.lit(cut) * F.col("n")).select(
        "item", "rows", (F.col("rows") / F.col("n")).alias("share")
    )


def distinct_estimate(df: DataFrame, keys: Sequence[str], item: str, lg_k: int = 14, name: str = "distinct") -> DataFrame:
    """Approximate distinct ``item`` values per group (HLL sketch, 2^lg_k
    buckets: about 1% relative error; exact for small groups)."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(item), lg_k)).cast("bigint").alias(name))


def quantiles(df: DataFrame, keys: Sequence[str], value: Column, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group: rank error at most n / ``accuracy``."""
    grouped = df.select(*keys, value.alias("__v")).where(F.col("__v").isNotNull()).groupBy(*keys)
    q = grouped.agg(F.percentile_approx("__v", list(probs), accuracy).alias("__q"))
    return q.select(*keys, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
