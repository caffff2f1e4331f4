"""How long messages waited until a consumer group had processed them.

A group has processed a message once it commits a greater offset. Offsets
are cut into blocks: within a block one sort finds each message's commit,
and the commits of later blocks are known per block. So a topic partition
with much traffic is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.joins import broadcast_if_small
from tallyflow.operators.offsets import GROUP_KEY, PARTITION_KEY

BLOCK = 100_000
# A task sorts about so many blocks, however many messages there are.
TASK_BLOCKS = 5


def processing_times(messages: DataFrame, commits: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every message once per group that commits for its topic partition.

    ``processed_at`` is the time of the group's first commit beyond the
    message, NULL without one. A later reset changes nothing, and neither do
    redelivered messages or repeated commits.
    """
    groups = broadcast_if_small(commits.select(*GROUP_KEY).distinct())
    once = messages.select(*PARTITION_KEY, "offset", "timestamp").dropDuplicates([*PARTITION_KEY, "offset"])
    waiting = once.join(groups, PARTITION_KEY).select(*GROUP_KEY, "offset", "timestamp", F.lit(None).cast("timestamp").alias("committed_at"))
    # a commit covers the offsets below it
    covering = commits.groupBy(*GROUP_KEY, (F.col("committed_offset") - 1).alias("offset")).agg(F.min("committed_at").alias("committed_at"))
    number = F.floor(F.col("offset") / F.lit(int(block))).alias("block")
    blocks = messages.select(*PARTITION_KEY, number).distinct().join(groups, PARTITION_KEY)
    tasks = max(1, math.ceil(blocks.count() / TASK_BLOCKS))
    points = waiting.unionByName(covering, allowMissingColumns=True).select("*", number).repartition(tasks, *GROUP_KEY, "block")

    firsts = covering.groupBy(*GROUP_KEY, number).agg(F.min("committed_at").alias("first"))
    beyond = Window.partitionBy(*GROUP_KEY).orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.join(firsts, [*GROUP_KEY, "block"], "full").select(*GROUP_KEY, "block", F.min("first").over(beyond).alias("later"))

    from_here = Window.partitionBy(*GROUP_KEY, "block").orderBy(F.col("offset").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = points.withColumn("within", F.min("committed_at").over(from_here)).where("timestamp IS NOT NULL")
    return found.join(broadcast_if_small(later), [*GROUP_KEY, "block"], "left").select(
        *GROUP_KEY, "offset", "timestamp", F.least("within", "later").alias("processed_at")
    )


def _rounded_down(value: Column, digits: int = 4) -> Column:
    """A whole number cut to its first ``digits`` digits. Keeps the order of values."""
    width = F.pow(F.lit(10), F.greatest(F.lit(0), F.length(F.abs(value).cast("string")) - digits)).cast("bigint")
    return value - F.pmod(value, width)


def lower_medians(counts: DataFrame, keys: Sequence[str], value: str, rows: str) -> DataFrame:
    """Exact lower median per group of values with row counts, as ``median``.

    Values are first counted in bins of four digits. Only those in the bin
    that holds the median are then sorted, so no group is sorted as a whole.
    """
    known = counts.where(F.col(value).isNotNull()).withColumn("bin", _rounded_down(F.col(value)))
    bins = known.groupBy(*keys, "bin").agg(F.sum(rows).alias("n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bins.select(*keys, "bin", (F.sum("n").over(upto) - F.col("n")).alias("before"), "n", F.ceil(F.sum("n").over(group) / 2).alias("half"))
    middle = ranked.where("before < half AND before + n >= half").select(*keys, "bin", "before", "half")
    inside = known.join(broadcast_if_small(middle), [*keys, "bin"])
    reached = F.col("before") + F.sum(rows).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return inside.withColumn("reached", reached).where("reached >= half").groupBy(*keys).agg(F.min(value).alias("median"))
