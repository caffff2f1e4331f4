"""Keyed upserts from micro-batches into a table, replay-safe.

Without a transactional table format, a merge is expressed as versions:
version ``n`` is the newest row per key over version ``n-1`` plus batch
``n``, written to its own folder and marked complete by Spark's success
marker. A replayed batch recomputes the same version from the same input
and overwrites it, so replays change nothing; readers take the highest
complete version. Rows are chosen by an ordering, not by arrival, so an
older record never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.latest import latest_per_key

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


class KeyedSnapshotTable:
    """A table keyed by ``keys`` whose rows are replaced by newer ones.

    ``order`` lists the columns, compared descending in turn, that decide
    which row of a key is newest; ``columns`` are the stored columns.
    """

    def __init__(self, root: str, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> None:
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.columns = list(columns)

    def version_path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{int(version)}"

    def committed_versions(self, spark: SparkSession) -> list[int]:
        fs, root, jvm = _fs(spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(VERSION_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def _base(self, spark: SparkSession, below: int | None) -> DataFrame | None:
        versions = [v for v in self.committed_versions(spark) if below is None or v < below]
        if not versions:
            return None
        return spark.read.parquet(self.version_path(versions[-1]))

    def merge(self, rows: DataFrame, version: int) -> None:
        """Write version ``version`` = previous version upserted with ``rows``."""
        spark = rows.sparkSession
        incoming = rows.select(*self.columns)
        base = self._base(spark, below=version)
        combined = incoming if base is None else base.select(*self.columns).unionByName(incoming)
        merged = latest_per_key(combined, self.keys, self.order, columns=self.columns)
        merged.write.mode("overwrite").parquet(self.version_path(version))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: the highest complete version."""
        base = self._base(spark, below=None)
        if base is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return base
