"""File sinks: published Parquet datasets and per-step result files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_parquet(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Save a result as compressed Parquet at a new shared path.

    Fails, leaving the path untouched, if anything exists there already, so
    a published dataset is never silently replaced.
    """
    df.write.mode("errorifexists").option("compression", compression).parquet(path)


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", files: int | None = None) -> None:
    """Save a result as files of ``fmt`` (parquet, json, csv, orc, text).

    ``files`` caps the number of files written, by merging partitions.
    """
    out = df.coalesce(files) if files else df
    out.write.mode(mode).format(fmt).save(path)
