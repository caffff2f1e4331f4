"""Handing rows to systems that have no Spark connector, with a commit per batch.

A :class:`RowSink` takes the rows of each partition in a task. Spark then
calls its ``commit`` once, on the driver, if all tasks succeeded, and its
``abort`` if the batch failed. So a sink that stages its rows until the
commit never shows half a batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


class RowSink(Protocol):
    """Where the rows of one batch go. It is sent to the tasks, so it must be picklable."""

    def write(self, rows: Iterator[pa.RecordBatch]) -> Any:
        """Take the rows of one partition; returns a receipt. A lost task is run again."""

    def commit(self, receipts: list[Any]) -> None:
        """Make the rows of all partitions visible."""

    def abort(self, receipts: list[Any]) -> None:
        """Drop what was taken. Failed tasks have no receipt."""


@dataclass
class _Taken(WriterCommitMessage):
    receipt: Any


class _SinkWriter(DataSourceArrowWriter):
    def __init__(self, sink: RowSink) -> None:
        self.sink = sink

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        return _Taken(self.sink.write(iterator))

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self.sink.commit([m.receipt for m in messages if m])

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self.sink.abort([m.receipt for m in messages if m])


def write_rows(df: DataFrame, sink: RowSink) -> None:
    """Hand all rows to ``sink``, a partition at a time. In a stream, call it for each batch."""
    format_name = f"rows_{uuid.uuid4().hex}"

    class RowSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
            return _SinkWriter(sink)

    df.sparkSession.dataSource.register(RowSource)
    df.write.format(format_name).mode("append").save()
