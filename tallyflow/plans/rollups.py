"""Department salary rollups: totals per department and event-time bucket.

The core transform, :func:`department_bucket_totals`, is the same for a
batch DataFrame and a stream: parse employee events, join the department
dimension, and sum salaries per department id text and five-minute bucket.
The jobs below run it as a stream with different sinks and delivery
guarantees; each returns the final totals it delivered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.config import run_folder, table_name
from tallyflow.functions.numbers import to_double
from tallyflow.functions.records import parse_records
from tallyflow.functions.times import EVENT_TIME_FORMAT, epoch_seconds, format_utc
from tallyflow.operators.aggregates import bucketed_sum, salted_sum, with_bucket
from tallyflow.operators.joins import join_dimension, unmatched_records
from tallyflow.plans.common import (
    BUCKET_SQL,
    DEPARTMENTS,
    EMPLOYEE_EVENTS_SQL,
    EMPLOYEE_FIELDS,
    MESSAGES,
    WHOLE_NUMBER_SQL,
    departments,
    employee_events,
    messages_batch,
    messages_stream,
)
from tallyflow.sinks.tables import insert_batch_partition
from tallyflow.sources.files import read_line_stream
from tallyflow.sources.tables import dataset_path, tables_version
from tallyflow.sources.topics import POSITION, read_message_files
from tallyflow.streaming.changelog import (
    BatchFolderWriter,
    Totals,
    current_from_changelog,
    read_changelog,
)
from tallyflow.streaming.deliveries import first_deliveries
from tallyflow.streaming.runner import StopRequests, run_planned

TOTALS_SCHEMA = "dno STRING, bucket STRING, total DOUBLE"
TOTAL_KEYS = ["dno", "bucket"]
# Running totals are one small row per group, and the records of a batch are
# summed before they are shuffled: few partitions hold them.
TOTALS_PARTITIONS = 24


def department_bucket_totals(
    messages: DataFrame,
    dim: DataFrame,
    width: int = 300,
    dedupe: bool = False,
) -> DataFrame:
    """Salary total per department id text and ``width``-second bucket.

    Records of exactly five fields whose department id, read as a whole
    number, matches a dimension id; unmatched records are dropped and a
    repeated dimension id counts a record once per match. With ``dedupe``,
    redelivered messages (same topic, partition and offset) count once.
    """
    if dedupe:
        messages = first_deliveries(messages.select(*POSITION, "value"))
    events = employee_events(messages)
    joined = join_dimension(events.select("hdate", "sal", "dno"), dim, "dno", "id")
    return bucketed_sum(joined, ["dno"], "hdate", "sal", width)


def deliver_totals(
    spark: SparkSession,
    data_dir: str,
    plan: Callable[[], DataFrame],
    job: str,
    schema: str = TOTALS_SCHEMA,
    keys: Sequence[str] = tuple(TOTAL_KEYS),
    fmt: str = "parquet",
    storage_root: str | None = None,
    stop: StopRequests | None = None,
    state_partitions: int | None = TOTALS_PARTITIONS,
) -> DataFrame:
    """Run a stream of running totals until caught up; returns the current totals.

    Each trigger's rows go to a folder of their own, one file per partition,
    which Spark commits as a whole; a replay overwrites it. ``plan`` is called
    again when the departments change. A run with the ``storage_root`` of an
    earlier one resumes from its positions and totals. A plan that shuffles
    whole records sets ``state_partitions`` to None, for the session's number.
    """
    root = storage_root or run_folder(spark, job)
    sink = Totals(f"{root}/changelog", job, schema, keys, fmt)
    version = tables_version(spark, data_dir, [DEPARTMENTS])
    run_planned(plan, sink, f"{root}/checkpoint", "update", version, stop, state_partitions=state_partitions)
    return sink.current(spark)


def dept_salary_rollup(
    spark: SparkSession,
    data_dir: str,
    width: int = 300,
    storage_root: str | None = None,
    max_files_per_trigger: int | None = None,
    stop: StopRequests | None = None,
) -> DataFrame:
    """Flagship stream job: running department bucket totals.

    Reads the topic from its earliest offset; every trigger emits the new
    total of each group the batch touched (update mode) and hands the rows
    of each partition and epoch to a writer. Positions and totals are
    checkpointed, so a restart resumes without loss or double counting.
    Departments may be rewritten or added while the job runs: each batch is
    joined with those at its start. Returns the current totals: per group,
    the row of the latest epoch.
    """
    plan = lambda: department_bucket_totals(messages_stream(spark, data_dir, max_files_per_trigger), departments(spark, data_dir), width)
    return deliver_totals(spark, data_dir, plan, "dept_salary_rollup", storage_root=storage_root, stop=stop)


def bucketed_salary_sum(spark: SparkSession, data_dir: str, width: int = 300) -> DataFrame:
    """Stream job: salary total per department id text and bucket, no join."""
    events = employee_events(messages_stream(spark, data_dir)).select("hdate", "sal", "dno")
    return deliver_totals(spark, data_dir, lambda: bucketed_sum(events, ["dno"], "hdate", "sal", width), "bucketed_salary_sum")


def rollup_exactly_once(spark: SparkSession, data_dir: str, width: int = 300) -> DataFrame:
    """The flagship rollup counting each broker message once.

    Redelivered copies share topic, partition and offset; the stream drops
    them before parsing, however late they arrive. Its state holds the runs
    of offsets seen, so it grows with their gaps, not with the messages.
    """
    plan = lambda: department_bucket_totals(messages_stream(spark, data_dir), departments(spark, data_dir), width, dedupe=True)
    return deliver_totals(spark, data_dir, plan, "rollup_exactly_once", state_partitions=None)


def rollup_to_files(spark: SparkSession, data_dir: str, width: int = 300, fmt: str = "json") -> DataFrame:
    """Each micro-batch's updated totals land as files in their own
    ``query_id=…/batch_id=…`` folder (overwritten on replay); the current
    totals are read back from the files."""
    plan = lambda: department_bucket_totals(messages_stream(spark, data_dir), departments(spark, data_dir), width)
    return deliver_totals(spark, data_dir, plan, "rollup_to_files", fmt=fmt)


def rollup_changelog_current(spark: SparkSession, data_dir: str, width: int = 300, changelog: str | None = None) -> DataFrame:
    """Update stream appended with batch ids to a changelog table, and the
    current totals derived from it.

    Each batch overwrites its own ``(query_id, batch_id)`` partition of the
    table, so a replayed batch does not add rows twice.
    """
    run = run_folder(spark, "rollup_changelog_current")
    name = changelog or table_name("rollup_changelog")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (dno STRING, bucket STRING, total DOUBLE, query_id STRING, batch_id BIGINT) "
        f"USING parquet PARTITIONED BY (query_id, batch_id) LOCATION '{run}/table'"
    )
    query_id = "rollup"

    def sink(batch: DataFrame, batch_id: int) -> None:
        insert_batch_partition(batch, name, {"query_id": query_id, "batch_id": batch_id})

    plan = lambda: department_bucket_totals(messages_stream(spark, data_dir), departments(spark, data_dir), width)
    run_planned(plan, sink, f"{run}/checkpoint", "update", tables_version(spark, data_dir, [DEPARTMENTS]), state_partitions=TOTALS_PARTITIONS)
    spark.catalog.refreshTable(name)
    log = spark.table(name).where(F.col("query_id") == query_id)
    return current_from_changelog(log, TOTAL_KEYS, ["dno", "bucket", "total"])


def dept_name_rollup(spark: SparkSession, data_dir: str, width: int = 300) -> DataFrame:
    """Stream job: salary total per department name and bucket.

    The record's id is replaced by the name of each matching department
    (names compared exactly, NULL one group). Resumes from its checkpoint.
    """

    def plan() -> DataFrame:
        events = employee_events(messages_stream(spark, data_dir)).select("hdate", "sal", "dno")
        named = join_dimension(events, departments(spark, data_dir), "dno", "id", select=["name"])
        return bucketed_sum(named, ["name"], "hdate", "sal", width)

    return deliver_totals(spark, data_dir, plan, "dept_name_rollup", "name STRING, bucket STRING, total DOUBLE", ["name", "bucket"])


def dept_salary_rollup_backfill(spark: SparkSession, data_dir: str, width: int = 300, result_table: str | None = None) -> DataFrame:
    """Bounded rerun of the flagship over the whole history.

    Runs until caught up (complete output mode) and replaces the result
    table with the totals of the last trigger, so it also replaces earlier
    backfills; returns that table.
    """
    run = run_folder(spark, "dept_salary_rollup_backfill")
    name = result_table or "dept_salary_rollup_backfill"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format("parquet").option("path", f"{run}/table").saveAsTable(name)

    plan = lambda: department_bucket_totals(messages_stream(spark, data_dir), departments(spark, data_dir), width)
    run_planned(plan, sink, f"{run}/checkpoint", "complete", tables_version(spark, data_dir, [DEPARTMENTS]), state_partitions=TOTALS_PARTITIONS)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def salted_dept_rollup(spark: SparkSession, data_dir: str, salts: int = 16, width: int = 300) -> DataFrame:
    """The rollup with hot groups spread over ``salts`` sub-groups first.

    The salt is a hash of the message position, so the records of a hot
    department and bucket are summed by many tasks before they are merged.
    The totals equal the unsalted rollup for any ``salts``.
    """
    msgs = messages_batch(spark, data_dir)
    events = employee_events(msgs, keep=POSITION)
    joined = join_dimension(events, departments(spark, data_dir), "dno", "id")
    bucketed = with_bucket(joined, "hdate", width)
    return salted_sum(bucketed, ["dno", "bucket"], "sal", salts=salts, salt_by=POSITION)


def dept_salary_rollup_batch(spark: SparkSession, data_dir: str, width: int = 300) -> DataFrame:
    """The flagship totals computed as one batch job over the whole table."""
    return department_bucket_totals(messages_batch(spark, data_dir), departments(spark, data_dir), width)


def unmatched_department_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee events whose department id matches no dimension row, per id text."""
    events = employee_events(messages_batch(spark, data_dir)).select("dno")
    return (
        unmatched_records(events, departments(spark, data_dir), "dno", "id")
        .groupBy("dno")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def file_stream_rollup(spark: SparkSession, data_dir: str, folder: str, width: int = 300, files_per_trigger: int = 1) -> DataFrame:
    """The flagship rollup fed by delimited text files landing in ``folder``.

    Files are read as a stream, ``files_per_trigger`` at a time; the
    checkpoint records processed files, so a restart reads none twice. The
    totals do not depend on file order. ``data_dir`` has the departments.
    """

    def plan() -> DataFrame:
        events = parse_records(read_line_stream(spark, folder, files_per_trigger, recursive=True), EMPLOYEE_FIELDS, text="value")
        joined = join_dimension(events.select("hdate", "sal", "dno"), departments(spark, data_dir), "dno", "id")
        return bucketed_sum(joined, ["dno"], "hdate", "sal", width)

    return deliver_totals(spark, data_dir, plan, "file_stream_rollup")


def rollup_watermarked(
    spark: SparkSession,
    data_dir: str,
    delay: str = "10 minutes",
    width: int = 300,
    max_files_per_trigger: int | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """The rollup with an event-time watermark: bounded state, late data dropped.

    Buckets are event-time windows; once the watermark (latest event time
    seen minus ``delay``) passes a bucket's end, its state is evicted and
    later records for it are dropped. Records with unreadable times have no
    bucket and are dropped too. Returns the totals delivered, per department
    and bucket, with the bucket start as text.
    """
    stream = messages if messages is not None else messages_stream(spark, data_dir, max_files_per_trigger)
    plan = lambda: watermarked_bucket_totals(stream, departments(spark, data_dir), delay, width)
    return deliver_totals(spark, data_dir, plan, "rollup_watermarked")


def watermarked_bucket_totals(messages: DataFrame, dim: DataFrame, delay: str = "10 minutes", width: int = 300) -> DataFrame:
    """Salary total per department id text and event-time window, with a watermark.

    Unreadable times are filtered out above the watermark, which they don't
    move. The optimizer pushes a filter below it down to the messages, with
    the whole parse inlined, so that every record would be parsed twice.
    """
    events = employee_events(messages).select("hdate", "sal", "dno")
    joined = join_dimension(events, dim, "dno", "id")
    timed = joined.withColumn("event_time", F.timestamp_seconds(epoch_seconds("hdate")))
    return (
        timed.withWatermark("event_time", delay)
        .where(F.col("event_time").isNotNull())
        .groupBy("dno", F.window("event_time", f"{int(width)} seconds").alias("w"))
        .agg(F.sum(to_double("sal")).alias("total"))
        .select("dno", format_utc(F.unix_seconds(F.col("w.start"))).alias("bucket"), "total")
    )


def graceful_stop(spark: SparkSession, data_dir: str, width: int = 300, files_per_trigger: int = 1, messages_path: str | None = None) -> DataFrame:
    """Stop a running rollup between batches, restart it, and finish.

    The first run is asked to stop while it writes its first batch, with the
    rest of the backlog unread; the second run resumes from the checkpoint.
    The delivered totals equal an uninterrupted run.
    """
    run = run_folder(spark, "graceful_stop")
    path = messages_path or dataset_path(data_dir, MESSAGES)
    plan = lambda: department_bucket_totals(read_message_files(spark, path, True, files_per_trigger), departments(spark, data_dir), width)
    sink = BatchFolderWriter(f"{run}/changelog", query_id="rollup")
    stop = StopRequests(spark, f"{run}/requests")

    def first(batch: DataFrame, batch_id: int) -> None:
        stop.request()
        sink(batch, batch_id)

    version = tables_version(spark, data_dir, [DEPARTMENTS])
    run_planned(plan, first, f"{run}/checkpoint", "update", version, stop, state_partitions=TOTALS_PARTITIONS)
    run_planned(plan, sink, f"{run}/checkpoint", "update", version, state_partitions=TOTALS_PARTITIONS)
    return current_from_changelog(read_changelog(spark, f"{run}/changelog", TOTALS_SCHEMA), TOTAL_KEYS)


def bucket_anomaly_flags(spark: SparkSession, data_dir: str, width: int = 300, threshold: float = 3.0, min_history: int = 5) -> DataFrame:
    """Flag department buckets whose total departs from the department's norm.

    The baseline of a bucket is the mean and standard deviation of the
    department's earlier buckets, so neither the bucket itself nor later ones
    blur it. A bucket is flagged when its total lies more than ``threshold``
    standard deviations from the mean. The first ``min_history`` buckets have
    no score. Buckets with an unreadable time or no readable salary are left
    out. The windows run over bucket totals, never over records.
    """
    totals = dept_salary_rollup_batch(spark, data_dir, width).where(F.col("bucket").isNotNull() & F.col("total").isNotNull())
    return flag_anomalies(totals, threshold, min_history)


def flag_anomalies(totals: DataFrame, threshold: float = 3.0, min_history: int = 5) -> DataFrame:
    """Score bucket totals (dno, bucket, total) against each department's earlier ones."""
    earlier = Window.partitionBy("dno").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    known = F.count(F.lit(1)).over(earlier) >= min_history
    based = totals.withColumns(
        {"baseline_mean": F.when(known, F.avg("total").over(earlier)), "baseline_stddev": F.when(known, F.stddev_samp("total").over(earlier))}
    )
    scored = based.withColumn(
        "z_score",
        F.when(F.col("baseline_stddev") > 0, (F.col("total") - F.col("baseline_mean")) / F.col("baseline_stddev")),
    )
    return scored.select(
        "dno", "bucket", "total", "baseline_mean", "baseline_stddev", "z_score",
        F.coalesce(F.abs(F.col("z_score")) > F.lit(threshold), F.lit(False)).alias("flagged"),
    )


__all__ = [
    "EVENT_TIME_FORMAT", "TOTALS_SCHEMA", "bucket_anomaly_flags", "bucketed_salary_sum",
    "department_bucket_totals", "dept_name_rollup", "dept_salary_rollup", "dept_salary_rollup_backfill",
    "dept_salary_rollup_batch", "file_stream_rollup", "graceful_stop", "rollup_changelog_current",
    "rollup_exactly_once", "rollup_to_files", "rollup_watermarked", "salted_dept_rollup",
    "unmatched_department_records", "watermarked_bucket_totals",
]


# Reference SQL (DuckDB) for the department bucket totals.
DEPARTMENT_BUCKET_TOTALS_SQL = (
    "WITH " + EMPLOYEE_EVENTS_SQL + "\n"
    "SELECT e.dno, " + BUCKET_SQL.format(c="e.hdate", w=300) + " AS bucket, sum(try_cast(e.sal AS DOUBLE)) AS total\n"
    "FROM emp e JOIN departments d ON d.id = " + WHOLE_NUMBER_SQL.format(c="e.dno") + "\n"
    "GROUP BY 1, 2"
)
BUCKETED_SALARY_SUM_SQL = (
    "WITH " + EMPLOYEE_EVENTS_SQL + "\n"
    "SELECT e.dno, " + BUCKET_SQL.format(c="e.hdate", w=300) + " AS bucket, sum(try_cast(e.sal AS DOUBLE)) AS total\n"
    "FROM emp e GROUP BY 1, 2"
)
DEPARTMENT_NAME_TOTALS_SQL = (
    "WITH " + EMPLOYEE_EVENTS_SQL + "\n"
    "SELECT d.name, " + BUCKET_SQL.format(c="e.hdate", w=300) + " AS bucket, sum(try_cast(e.sal AS DOUBLE)) AS total\n"
    "FROM emp e JOIN departments d ON d.id = " + WHOLE_NUMBER_SQL.format(c="e.dno") + "\n"
    "GROUP BY 1, 2"
)
DEPARTMENT_BUCKET_TOTALS_ONCE_SQL = DEPARTMENT_BUCKET_TOTALS_SQL.replace(
    "FROM topic_messages", 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)'
)
UNMATCHED_DEPARTMENT_RECORDS_SQL = (
    "WITH " + EMPLOYEE_EVENTS_SQL + "\n"
    "SELECT e.dno, count(*) AS records FROM emp e\n"
    "WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = " + WHOLE_NUMBER_SQL.format(c="e.dno") + ")\n"
    "GROUP BY 1"
)


def rollup_to_database(spark: SparkSession, data_dir: str, connect, table: str = "dept_bucket_totals", width: int = 300) -> None:
    """Deliver the running department bucket totals to a relational table.

    Each trigger's updated totals are upserted by (dno, bucket) through a
    DB-API connection from ``connect()``, one connection per partition and
    batched statements, so a repeated batch leaves one row per group. The
    table must exist with columns ``dno, bucket, total``.
    """
    from tallyflow.sinks.jdbc import upsert_rows

    run = run_folder(spark, "rollup_to_database")

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(batch.select("dno", "bucket", "total"), connect, table, TOTAL_KEYS)

    plan = lambda: department_bucket_totals(messages_stream(spark, data_dir), departments(spark, data_dir), width)
    run_planned(plan, sink, f"{run}/checkpoint", "update", tables_version(spark, data_dir, [DEPARTMENTS]), state_partitions=TOTALS_PARTITIONS)
