"""Replay-safe micro-batch outputs and the current state derived from them.

An update-mode aggregate emits, each trigger, the new total of every group
the batch touched. Appending those rows with their ``batch_id`` gives a
changelog; the current total of a group is its row from the highest batch.
Each batch is written to its own ``query_id=…/batch_id=…`` folder with
overwrite, so a batch replayed after a crash replaces its earlier attempt
instead of adding to it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.latest import latest_per_key
from tallyflow.sources.files import listed_files

BATCH_COL = "batch_id"
QUERY_COL = "query_id"


def batch_folder(root: str, query_id: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{QUERY_COL}={query_id}/{BATCH_COL}={int(batch_id)}"


class BatchFolderWriter:
    """``foreachBatch`` callback writing each batch to its own folder.

    ``query_id`` names the stream (stable across restarts of one checkpoint);
    ``on_batch`` is called after each write, e.g. to audit offsets.
    """

    def __init__(
        self,
        root: str,
        query_id: str,
        fmt: str = "parquet",
        on_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        self.root = root
        self.query_id = query_id
        self.fmt = fmt
        self.on_batch = on_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(self.fmt).save(batch_folder(self.root, self.query_id, batch_id))
        if self.on_batch is not None:
            self.on_batch(batch, batch_id)


def read_changelog(spark: SparkSession, root: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All batches of a changelog folder, with ``query_id`` and ``batch_id``."""
    full = f"{schema}, {QUERY_COL} STRING, {BATCH_COL} BIGINT"
    return spark.read.schema(full).format(fmt).load(root)


def current_from_changelog(changelog: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row of the highest batch: the current totals.

    A NULL total is a value, not a deletion.
    """
    cols = list(columns) if columns is not None else [c for c in changelog.columns if c not in (QUERY_COL, BATCH_COL)]
    return latest_per_key(changelog, keys, [BATCH_COL], columns=cols).select(*keys, *[c for c in cols if c not in keys])


SNAPSHOT_EVERY = 100


def _numbers(spark: SparkSession, folder: str, name: str) -> set[int]:
    """Numbers n of the finished folders ``name=n`` in a folder."""
    pattern = re.compile(rf"/{name}=(\d+)/_SUCCESS$")
    return {int(found[1]) for path, *_ in listed_files(spark, folder) if (found := pattern.search(path))}


class Totals:
    """Running totals as a changelog, with snapshots that take in its older batches.

    A ``foreachBatch`` callback like :class:`BatchFolderWriter`. Every
    ``every`` batches the newest snapshot and the batches since are merged
    into a new one. The latest batch is left out, as only that one may be
    replayed. Reading the current totals takes the newest snapshot and the
    batches after it, however long the stream has run.
    """

    def __init__(self, root: str, query_id: str, schema: str, keys: Sequence[str], fmt: str = "parquet", every: int = SNAPSHOT_EVERY) -> None:
        self.writer = BatchFolderWriter(root, query_id, fmt)
        self.folder, self.snapshots = f"{root.rstrip('/')}/{QUERY_COL}={query_id}", f"{root.rstrip('/')}-snapshots/{query_id}"
        self.schema, self.keys, self.fmt, self.every = schema, list(keys), fmt, every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.writer(batch, batch_id)
        if batch_id and batch_id % self.every == 0:
            held = self._held(batch.sparkSession, batch_id - 1)
            held.write.mode("overwrite").parquet(f"{self.snapshots}/upto={batch_id - 1}")

    def _held(self, spark: SparkSession, last: int | None = None) -> DataFrame:
        """Newest row of every key up to batch ``last``, with its batch_id."""
        taken = max((n for n in _numbers(spark, self.snapshots, "upto") if last is None or n <= last), default=-1)
        newer = sorted(n for n in _numbers(spark, self.folder, BATCH_COL) if n > taken and (last is None or n <= last))
        full = f"{self.schema}, {BATCH_COL} BIGINT"
        log = spark.createDataFrame([], full)
        if newer:
            paths = [f"{self.folder}/{BATCH_COL}={n}" for n in newer]
            log = spark.read.schema(full).format(self.fmt).option("basePath", self.folder).load(paths)
        if taken >= 0:
            log = log.unionByName(spark.read.schema(full).parquet(f"{self.snapshots}/upto={taken}"))
        return latest_per_key(log, self.keys, [BATCH_COL], columns=log.columns).select(*log.columns)

    def current(self, spark: SparkSession) -> DataFrame:
        """The current total of every key."""
        return self._held(spark).drop(BATCH_COL)
