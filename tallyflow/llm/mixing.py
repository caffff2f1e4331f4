"""Mixing sources to target weights by entropy balancing.

Every document starts with a prior rate, the number of times it would be
taken. Entropy balancing looks for the rates nearest to these priors, in
relative entropy over words, under which each source gives its target number
of words. The convex dual has one multiplier per source: a document's rate is
its prior tilted by the exponential of that multiplier, up to a limit.
Newton steps on aggregated sums find the multipliers; the rates are then
rounded into whole copies so that each source stays at its target.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import WORD_PATTERN, whole_text, written
from tallyflow.sources.tables import load

MAX_COPIES = 2.0
# Documents of one source are rounded in order of size, in this many strands per size class.
STRANDS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float = MAX_COPIES) -> DataFrame:
    """Target words per source from repeating weights.

    Takes ``source`` and ``size``. The sources, in code point order with null
    last, take ``weights`` in turn and share ``share`` times all words. No
    target exceeds ``limit`` times its source's words; the excess goes to the
    others by weight. Returns source, source_size and target.

    One row per source passes the windows here, never the documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    # Sources reach their cap in order of cap per weight: with all earlier
    # ones capped, the rest share the remaining words by weight.
    cap = F.col("source_size") * F.lit(float(limit))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)
    levelled = weighed.withColumn("level", level).withColumn("capped", F.col("weight") * F.col("level") >= cap)
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(Window.partitionBy())
    return levelled.select("source", "source_size", F.when(F.col("capped"), cap).otherwise(F.col("weight") * shared).alias("target"))


def balance(
    spark: SparkSession, priors: DataFrame, targets: DataFrame, limit: float = MAX_COPIES, tolerance: float = 1e-6, max_steps: int = 50
) -> DataFrame:
    """The multiplier of each source whose tilted rates meet its target.

    ``priors`` holds source, prior and size (documents of equal source and
    prior may be summed into one row, which changes nothing). ``targets``
    holds source and target. Returns source and ``tilt``; a document's rate
    is ``least(limit, prior * exp(tilt))``. Sources without words keep tilt 0.
    """
    named = priors.select("source", "prior", "size").withColumnRenamed("source", "of")
    tilts = targets.select("source", "target", F.lit(0.0).alias("tilt"), F.lit(False).alias("met"))
    rate = F.col("prior") * F.exp("tilt")
    free = F.when(rate < limit, F.col("size") * rate).otherwise(0.0)
    for _ in range(max_steps):
        sums = (
            tilts.join(named, F.col("source").eqNullSafe(F.col("of")), "left")
            .groupBy("source", "target", "tilt")
            .agg(F.sum(F.col("size") * F.least(rate, F.lit(limit))).alias("taken"), F.sum(free).alias("slope"))
        )
        # Newton on the logarithm of the constraint: one step if no rate is at its limit
        met = ~(F.abs(F.col("taken") - F.col("target")) > tolerance * F.col("target")) | (F.coalesce(F.col("slope"), F.lit(0.0)) <= 0)
        step = F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.col("slope")
        moved = F.col("tilt") + F.greatest(F.lit(-20.0), F.least(F.lit(20.0), step))
        tilts = written(spark, sums.select("source", "target", F.when(F.coalesce(met, F.lit(True)), F.col("tilt")).otherwise(moved).alias("tilt"), F.coalesce(met, F.lit(True)).alias("met")), "mixing-tilts")
        if tilts.filter(~F.col("met")).isEmpty():
            break
    return tilts.select("source", "tilt")


def copies(rated: DataFrame, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Round each document's ``rate`` to whole ``copies``, source by source.

    Documents stand in order of size, and one is added whenever the running
    sum of the fractions passes a whole number. So neighbours of like size
    stand in for each other, and a source misses its words by about one
    document. The running sum is made in two steps, within small strands and
    over their totals, so that no task holds a whole source.
    """
    whole = F.floor("rate")
    # fractions as whole billionths: their sums don't depend on the order of addition
    part = F.round((F.col("rate") - whole) * 1_000_000_000).cast("long")
    strands = rated.withColumns(
        {
            "_whole": whole.cast("long"),
            "_part": part,
            "_class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"),
            "_strand": F.pmod(F.xxhash64(*order), F.lit(STRANDS)).cast("int"),
        }
    )
    place = ["source", "_class", "_strand"]
    totals = strands.groupBy(*place).agg(F.sum("_part").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_class", "_strand").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*(F.col(c).alias(f"o{c}") for c in place), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    same = F.col("source").eqNullSafe(F.col("osource")) & (F.col("_class") == F.col("o_class")) & (F.col("_strand") == F.col("o_strand"))
    running = F.sum("_part").over(Window.partitionBy(*place).orderBy("size", *order).rowsBetween(Window.unboundedPreceding, 0))
    joined = strands.withColumn("_upto", running).join(offsets, same, "left").withColumn("_upto", F.col("_upto") + F.col("_offset") + 500_000_000)
    billion = F.lit(1_000_000_000)
    added = F.floor(F.col("_upto") / billion) - F.floor((F.col("_upto") - F.col("_part")) / billion)
    return joined.withColumn("copies", (F.col("_whole") + added).cast("long")).select(*rated.columns, "copies")


def settled(spark: SparkSession, rounded: DataFrame, rounds: int = 3) -> DataFrame:
    """Move each source nearer to its target by one copy of one document at a time.

    Each round finds, per source, the document whose size is nearest to the
    words still missing or too many, and rounds its rate the other way. This
    matters for small sources, where one document is a large share.
    """
    for _ in range(rounds):
        rounded = written(spark, rounded, "mixing-copies")
        sums = rounded.groupBy("source").agg(F.first("target").alias("_target"), F.sum(F.col("copies") * F.col("size")).alias("_words"))
        gaps = sums.select(F.col("source").alias("_of"), (F.col("_target") - F.col("_words")).alias("_gap"))
        near = rounded.join(gaps, F.col("source").eqNullSafe(F.col("_of")))
        other = F.when(F.col("_gap") > 0, F.col("copies") < F.col("rate")).otherwise(F.col("copies") > F.col("rate"))
        better = other & (F.col("size") > 0) & (F.col("size") < 2 * F.abs("_gap"))
        distance = F.struct(F.abs(F.abs("_gap") - F.col("size")), "doc_id")
        chosen = near.filter(better).groupBy("_of").agg(F.min_by(F.struct("doc_id", F.signum("_gap").cast("long").alias("change")), distance).alias("_one"))
        chosen = chosen.select("_of", F.col("_one.doc_id").alias("_doc"), "_one.change")
        same = F.col("source").eqNullSafe(F.col("_of")) & (F.col("doc_id") == F.col("_doc"))
        changed = F.col("copies") + F.coalesce(F.col("change"), F.lit(0))
        rounded = rounded.join(chosen, same, "left").withColumn("copies", changed).select(*rounded.columns)
    return rounded


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def mix(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document, so that sources meet their targets.

    Sizes are words; null text has none. Returns doc_id, source, size,
    source_size, target, rate, copies and taken (copies times size). Equal
    input gives equal output. Rows with the same doc_id are rounded each for
    itself. An empty table gives an empty mix.
    """
    sized = written(spark, docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(whole_text()).alias("size")), "mixing-sizes")
    targets = written(spark, source_targets(sized, weights, share, limit), "mixing-targets")
    priors = sized.groupBy("source").agg(F.sum("size").alias("size")).withColumn("prior", F.lit(1.0))
    tilts = balance(spark, priors, targets, limit)
    sources = targets.join(tilts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumnRenamed("source", "of")
    rated = sized.join(sources, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    rated = rated.withColumn("rate", F.least(F.lit(limit), F.exp("tilt"))).drop("tilt")
    return settled(spark, copies(rated)).withColumn("taken", F.col("copies") * F.col("size"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each.

    Sources weigh 5, 2 and 1 in turn and share one and a half times all
    words; no document is taken more than twice.
    """
    return mix(spark, load(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
