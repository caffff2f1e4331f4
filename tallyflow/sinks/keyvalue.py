"""Upserts by key: into a table of puts, or through a key-value store's client."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.latest import latest_per_key
from tallyflow.sinks.rows import write_rows


class KeyValueTable:
    """Keys and values as a table in a shared folder: the newest put of a key is its value.

    Spark writes and commits each batch as a folder of its own, which a
    replay overwrites.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder.rstrip("/")

    def put(self, df: DataFrame, keys: Sequence[str], value: str, batch_id: int = 0) -> None:
        """Upsert ``value`` by ``keys``; a NULL value is stored as an absent one."""
        columns = [F.col(k).cast("string").alias(f"k{i}") for i, k in enumerate(keys)]
        rows = df.select(*columns, F.col(value).cast("string").alias("v"), F.monotonically_increasing_id().alias("seq"))
        rows.write.mode("overwrite").parquet(f"{self.folder}/batch_id={int(batch_id)}")

    def read(self, spark: SparkSession, key_names: Sequence[str], value_name: str = "value", value_type: str = "string") -> DataFrame:
        """The current value of every key."""
        columns = [f"k{i}" for i in range(len(key_names))]
        puts = spark.read.schema(", ".join([f"{c} STRING" for c in [*columns, "v"]] + ["seq BIGINT", "batch_id BIGINT"])).parquet(self.folder)
        latest = latest_per_key(puts, columns, ["batch_id", "seq"], columns=[*columns, "v"])
        return latest.select(*[F.col(c).alias(n) for c, n in zip(columns, key_names)], F.col("v").cast(value_type).alias(value_name))


class StoreClient(Protocol):
    """A connection to a key-value store. Puts stay unseen until their batch is committed."""

    def put_many(self, batch_id: int, items: list[tuple[tuple, Any]]) -> None: ...

    def commit(self, batch_id: int) -> None: ...

    def abort(self, batch_id: int) -> None: ...

    def close(self) -> None: ...


@dataclass
class _Puts:
    connect: Callable[[], StoreClient]
    batch_id: int
    batch_size: int

    def write(self, rows: Iterator[pa.RecordBatch]) -> int:
        sent, client = 0, self.connect()
        try:
            for batch in rows:
                for start in range(0, batch.num_rows, self.batch_size):
                    *keys, values = (c.to_pylist() for c in batch.slice(start, self.batch_size).columns)
                    client.put_many(self.batch_id, list(zip(zip(*keys), values)))
                sent += batch.num_rows
        finally:
            client.close()
        return sent

    def _end(self, how: str) -> None:
        client = self.connect()
        try:
            getattr(client, how)(self.batch_id)
        finally:
            client.close()

    def commit(self, receipts: list[int]) -> None:
        self._end("commit")

    def abort(self, receipts: list[int]) -> None:
        self._end("abort")


def write_key_value(df: DataFrame, keys: Sequence[str], value: str, connect: Callable[[], StoreClient], batch_id: int = 0, batch_size: int = 500) -> None:
    """Upsert ``value`` by ``keys`` into a store, in batches, over one connection per partition.

    The batch is committed when all partitions are through and aborted if
    one fails for good. A task that is run again repeats its puts.
    """
    write_rows(df.select(*keys, value), _Puts(connect, int(batch_id), batch_size))
