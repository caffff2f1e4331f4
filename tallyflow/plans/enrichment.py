"""Micro-batch enrichment, publishing and shrinking jobs over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.config import run_folder, table_name
from tallyflow.functions.records import decode_utf8, join_fields
from tallyflow.operators.joins import join_dimension
from tallyflow.operators.maintenance import filter_and_shrink as shrink
from tallyflow.operators.offsets import offset_ranges
from tallyflow.plans.common import (
    DEPARTMENTS,
    PARSED_MESSAGES_SQL,
    WHOLE_NUMBER_SQL,
    department_members,
    messages_batch,
    messages_stream,
)
from tallyflow.sinks.tables import create_table_if_absent, insert_batch_partition
from tallyflow.sources.tables import dataset_path, load
from tallyflow.sources.topics import MESSAGE_SCHEMA, message_rows
from tallyflow.streaming.changelog import BatchFolderWriter
from tallyflow.streaming.runner import StopRequests, run_planned


def enrich_members(batch: DataFrame, dim: DataFrame) -> DataFrame:
    """Member records with the department id replaced by each matching
    department's name (NULL names kept); unmatched records give no row."""
    members = department_members(batch).select("dno", "ename")
    return join_dimension(members, dim, "dno", "id", select=["name"]).select(F.col("name").alias("dno"), "ename")


def dept_member_enrichment(
    spark: SparkSession, data_dir: str, target: str | None = None, max_files_per_trigger: int | None = None, stop: StopRequests | None = None
) -> DataFrame:
    """Stateless micro-batch job appending enriched member rows to a table.

    Every batch re-reads the department table (so dimension changes apply
    to the next batch), joins it, and overwrites its own ``(query_id,
    batch_id)`` partition of the target, created if absent: a replayed
    batch replaces its earlier attempt. The checkpoint advances only after
    the batch's write succeeded. Each batch's from/until offsets per topic
    partition are recorded next to it. A request to stop (``stop``) lets the
    batch in flight finish. Returns the target's rows.
    """
    run = run_folder(spark, "dept_member_enrichment")
    name = target or table_name("dept_members")
    create_table_if_absent(spark, name, "dno STRING, ename STRING, query_id STRING, batch_id BIGINT", f"{run}/table", partitioned_by="query_id, batch_id")
    query_id = "enrich"
    audit = BatchFolderWriter(f"{run}/offsets", query_id=query_id)
    dim_path = dataset_path(data_dir, DEPARTMENTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        # read twice rather than persisted: a first batch may be the whole topic, and the audit needs no payloads
        dim = batch.sparkSession.read.parquet(dim_path)
        insert_batch_partition(enrich_members(batch, dim), name, {"query_id": query_id, "batch_id": batch_id})
        audit(offset_ranges(batch), batch_id)

    run_planned(lambda: messages_stream(spark, data_dir, max_files_per_trigger), process, f"{run}/checkpoint", stop=stop)
    spark.catalog.refreshTable(name)
    return spark.table(name).select("dno", "ename")


def publish_records(spark: SparkSession, data_dir: str, topic: str = "departments", topic_path: str | None = None, servers: str | None = None) -> DataFrame:
    """Encode each department as a ``id,name`` message keyed by its id and
    publish it; then read the topic back as key and value text.

    A NULL name becomes an empty field, so every message keeps its comma.
    With ``servers`` the messages go to Kafka; otherwise to a file-backed
    topic folder in the broker row layout.
    """
    deps = load(spark, data_dir, DEPARTMENTS)
    encoded = deps.select(
        F.col("id").cast("string").alias("key"),
        join_fields([F.col("id"), F.col("name")]).alias("value"),
    )
    if servers:
        (encoded.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
         .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        back = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
                .option("startingOffsets", "earliest").load())
    else:
        path = topic_path or f"{run_folder(spark, 'publish_records')}/topics"
        message_rows(encoded, topic).write.mode("append").partitionBy("topic").parquet(path)
        back = spark.read.schema(MESSAGE_SCHEMA).parquet(path).where(F.col("topic") == topic)
    return back.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def filter_and_shrink(spark: SparkSession, data_dir: str, topic: str = "staff-feed-audit", files: int = 4, out: str | None = None) -> DataFrame:
    """Keep one topic's messages and write them as at most ``files`` evenly
    sized files; returns the written rows."""
    path = out or f"{run_folder(spark, 'filter_and_shrink')}/out"
    shrink(messages_batch(spark, data_dir), F.col("topic") == topic, files).write.mode("errorifexists").parquet(path)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


# Reference SQL (DuckDB).

DEPT_MEMBER_ENRICHMENT_SQL = (
    "WITH " + PARSED_MESSAGES_SQL + ",\nmembers AS (SELECT f[1] AS dno, f[2] AS ename FROM parsed_messages WHERE len(f) = 2)\n"
    "SELECT d.name AS dno, m.ename FROM members m JOIN departments d ON d.id = " + WHOLE_NUMBER_SQL.format(c="m.dno")
)
PUBLISH_RECORDS_SQL = "SELECT CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) || ',' || coalesce(name, '') AS value FROM departments"
FILTER_AND_SHRINK_SQL = "SELECT * FROM topic_messages WHERE topic = 'staff-feed-audit'"
