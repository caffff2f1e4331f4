"""Tables: Parquet datasets, catalog tables, typed text tables, lookups."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyflow.sources.files import listed_files


def dataset_path(data_dir: str, name: str) -> str:
    """Path of dataset ``name`` stored as ``<name>.parquet`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read dataset ``name`` from ``data_dir`` (Parquet, its own schema)."""
    return spark.read.parquet(dataset_path(data_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a (database-qualified) catalog table."""
    return spark.table(name)


def attach_parquet(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Expose a shared Parquet dataset as a temporary view of this session."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(view)
    return df


def declare_delimited_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    location: str,
    sep: str = "\t",
    null_value: str = "\\N",
) -> str:
    """Declare a typed table over delimited text files, if absent.

    No quoting: a quote character is data. ``null_value`` (``\\N`` by
    default) and empty fields read as NULL; numbers that do not parse as
    their column's type read as NULL; strings keep their white space; short lines are padded with NULLs and
    extra fields are ignored.
    """
    esc_sep = sep.replace("\\", "\\\\").replace("'", "\\'")
    esc_null = null_value.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING csv "
        f"OPTIONS (sep '{esc_sep}', quote '', escape '', nullValue '{esc_null}', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
        f"mode 'PERMISSIVE', header 'false') LOCATION '{location}'"
    )
    return name


def register_lookups(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Register lookup tables as views, so that configured SQL reads them by name.

    A view keeps the files that its table has now. A long-running stream
    registers them again when :func:`tables_version` changes.
    """
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)


def tables_version(spark: SparkSession, data_dir: str, names: Iterable[str]) -> Callable[[], object]:
    """A function that tells the state of some tables: it changes when one is rewritten or extended."""
    paths = [dataset_path(data_dir, name) for name in names]
    return lambda: tuple(listed_files(spark, path) for path in paths)
