"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import signal
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyflow.sources.files import listed_files, write_marker

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = "5 seconds",
    name: str | None = None,
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``every`` until stopped.

    Positions and state live in ``checkpoint``; starting again with the same
    checkpoint resumes where the last run committed.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if every:
        w = w.trigger(processingTime=every)
    if name:
        w = w.queryName(name)
    return w.start()


def run_until_caught_up(
    writer: DataStreamWriter,
    checkpoint: str,
    name: str | None = None,
    timeout: float | None = None,
) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the
    source's per-trigger caps allow, then stop (a bounded backfill run)."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    finished = q.awaitTermination(timeout) if timeout else q.awaitTermination()
    if finished is False:
        q.stop()
        raise TimeoutError(f"stream {q.name or q.id} did not finish within {timeout}s")
    err = q.exception()
    if err is not None:
        raise err
    return q


class StopRequests:
    """Requests to stop a stream between batches, from this or any other process.

    A request is a new file in ``folder``, which other processes reach too.
    Those from before this object was made don't count, so a restart isn't
    stopped by the request that ended the run before it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.asked = threading.Event()
        self.old = listed_files(spark, folder)

    def request(self) -> None:
        """Ask for a stop, in whatever process the stream runs."""
        write_marker(self.spark, f"{self.folder}/stop-{uuid.uuid4().hex}")

    def at_shutdown(self) -> None:
        """Ask for a stop when this process is told to end (SIGTERM). Call it from the main thread."""
        signal.signal(signal.SIGTERM, lambda *_: self.asked.set())

    def made(self) -> bool:
        return self.asked.is_set() or bool(listed_files(self.spark, self.folder) - self.old)


class BatchRefused(Exception):
    """Ends a stream before a batch has done any work. The batch runs after a restart."""


def run_planned(
    plan: Callable[[], DataFrame],
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    version: Callable[[], object] = lambda: None,
    stop: StopRequests | None = None,
    every: str | None = None,
    poll: float = 0.5,
    patience: float = 60.0,
    state_partitions: int | None = None,
) -> None:
    """Run a stream that is planned afresh when the tables it looks things up in change.

    A running query keeps the files that a table had when it was planned.
    ``version`` tells the state of those tables. If it has changed, the next
    batch is refused before it does any work, ``plan`` is called again and the
    query resumes from its checkpoint. So each batch sees the tables as they
    are when it starts, and earlier results stay as they were delivered. A
    batch that fails because a table changed under it is repeated, too, so
    ``sink`` must replace what it wrote for the same batch. A table that is
    just being rewritten is waited for, up to ``patience`` seconds.

    Returns when all data available has been processed or, with ``every``
    (such as ``5 seconds``), keeps running. A stop request ends both between
    two batches.

    The state is kept in as many partitions as the session shuffles to, and
    every batch reads and commits each of them. ``state_partitions`` lowers
    that number for a stream with little state. It is fixed by the first run
    of a checkpoint.
    """
    stopping = lambda: stop is not None and stop.made()
    while not stopping():
        planned, stream = _settled_plan(plan, version, poll, patience)

        def guarded(batch: DataFrame, batch_id: int) -> None:
            if stopping() or version() != planned:
                raise BatchRefused(f"batch {batch_id} is left to the next run")
            sink(batch, batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(guarded).option("checkpointLocation", checkpoint)
        writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
        query = _start_with(writer, stream.sparkSession, state_partitions)
        try:
            while not query.awaitTermination(poll):
                status = query.status
                if stopping() and not status["isTriggerActive"] and not status["isDataAvailable"]:
                    query.stop()
            return
        except StreamingQueryException as error:
            refused = BatchRefused.__name__ in str(error)
            if not refused and version() == planned:
                raise


def _start_with(writer: DataStreamWriter, spark: SparkSession, partitions: int | None) -> StreamingQuery:
    """Start a query with at most so many shuffle partitions; the session keeps its own number.

    A query copies the session's settings when it starts.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    if partitions is None or partitions >= int(usual):
        return writer.start()
    spark.conf.set(SHUFFLE_PARTITIONS, str(int(partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def _settled_plan(plan: Callable[[], DataFrame], version: Callable[[], object], poll: float, patience: float) -> tuple[object, DataFrame]:
    """A plan, and the version of the tables that it was made for."""
    deadline = time.monotonic() + patience
    while True:
        before = version()
        try:
            stream = plan()
            if version() == before:
                return before, stream
        except AnalysisException:
            # a table may have no files for a moment while it is overwritten
            if before is None or time.monotonic() > deadline:
                raise
        time.sleep(poll)
