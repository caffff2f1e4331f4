"""Table maintenance: compaction of small files and shrinking filtered data.

Streams and selective filters leave many small files behind. These
operators rewrite data into a new target with a chosen or size-derived
number of files; the source is only read, never modified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.joins import broadcast_if_small

DEFAULT_TARGET_BYTES = 256_000_000


def compact_table(spark: SparkSession, source: str, target: str, files: int = 1, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Rewrite table ``source`` into a new table ``target`` of ``files`` files.

    A round-robin repartition gives evenly sized files; ``target`` must not
    be the table being read.
    """
    w = spark.table(source).repartition(int(files)).write.mode("errorifexists").format(fmt)
    if path:
        w = w.option("path", path)
    w.saveAsTable(target)
    return spark.table(target)


def files_per_partition(spark: SparkSession, path: str, partition_cols: Sequence[str], target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Per table partition, the file count that keeps files near
    ``target_bytes``: its on-disk size divided by the target, rounded up.

    Sizes come from the file listing, one row per file; no file is opened.
    """
    files = spark.read.format("binaryFile").load(path).select(*partition_cols, F.col("length").alias("s"))
    return files.groupBy(*partition_cols).agg(
        F.greatest(F.lit(1), F.ceil(F.sum("s") / F.lit(float(target_bytes)))).cast("int").alias("__files")
    )


def compact_partitions(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    partition_cols: Sequence[str],
    target_bytes: int = DEFAULT_TARGET_BYTES,
    fmt: str = "parquet",
) -> DataFrame:
    """Rewrite a partitioned dataset into a new one with few files per partition.

    Each partition's rows are spread over ``ceil(size / target_bytes)``
    hash buckets, and every bucket is written by a single task, so a
    partition gets at most that many files while a large partition is
    still written by several tasks in parallel.
    """
    src = spark.read.format(fmt).load(source_path)
    cols = list(partition_cols)
    counts = files_per_partition(spark, source_path, cols, target_bytes)
    # one row per table partition, as in the file listing on the driver; as local rows their true size is known
    sizes = broadcast_if_small(spark.createDataFrame(counts.collect(), counts.schema))
    data_cols = [c for c in src.columns if c not in cols]
    bucketed = src.join(sizes, cols).withColumn("__bucket", F.pmod(F.xxhash64(*data_cols), F.col("__files")))
    out = bucketed.repartition(*[F.col(c) for c in cols], F.col("__bucket")).drop("__files", "__bucket")
    out.select(*src.columns).write.mode("errorifexists").format(fmt).partitionBy(*cols).save(target_path)
    return spark.read.format(fmt).load(target_path)


def filter_and_shrink(df: DataFrame, predicate: Column, files: int, even: bool = True) -> DataFrame:
    """Keep the rows matching ``predicate`` in at most ``files`` partitions.

    ``even`` redistributes the survivors round-robin (one shuffle, equal
    sizes); otherwise neighbouring partitions are merged without a shuffle.
    """
    kept = df.where(predicate)
    return kept.repartition(int(files)) if even else kept.coalesce(int(files))


def count_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Data files per leaf folder below ``path`` (metadata listing only)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    out: dict[str, int] = {}
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        parent = st.getPath().getParent().toString()
        out[parent] = out.get(parent, 0) + 1
    return out
