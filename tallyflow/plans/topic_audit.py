"""Audits of the message feed and the consumer groups reading it.

These jobs watch the topic itself rather than the records in it: record
shapes, bad encodings, redeliveries, offset holes, throughput, skewed keys,
committed positions and lag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.config import run_folder
from tallyflow.functions.records import decode_utf8, field_count, is_valid_utf8
from tallyflow.functions.times import floor_timestamp, utc_date
from tallyflow.operators import delays as waits
from tallyflow.operators import offsets as ops
from tallyflow.operators.latest import latest_per_key
from tallyflow.operators.sketches import heavy_hitters
from tallyflow.plans.common import PARSED_MESSAGES_SQL, messages_batch, messages_stream
from tallyflow.sources.tables import load
from tallyflow.sources.topics import decode_payloads
from tallyflow.streaming.changelog import BatchFolderWriter, read_changelog
from tallyflow.streaming.runner import run_until_caught_up

COMMITS = "offset_commits"
PAYLOAD_SCHEMA = "topic STRING, partition INT, offset BIGINT, key STRING, value STRING"


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, COMMITS)


def topic_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic with its fixed reader schema; keep position and the
    key and payload decoded as UTF-8 (U+FFFD for bad bytes, NULL kept)."""
    run = run_folder(spark, "topic_payloads")
    decoded = decode_payloads(messages_stream(spark, data_dir))
    run_until_caught_up(decoded.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint")
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{run}/out")


def record_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and field count (NULL count for a NULL payload)."""
    m = messages_batch(spark, data_dir)
    return (
        m.select("topic", field_count(decode_utf8("value")).cast("int").alias("field_count"))
        .groupBy("topic", "field_count")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def invalid_utf8_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload is not valid UTF-8, with its length in bytes."""
    m = messages_batch(spark, data_dir)
    return m.where(F.col("value").isNotNull() & ~is_valid_utf8("value")).select(
        "topic", "partition", "offset", F.octet_length("value").cast("int").alias("bytes")
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once."""
    return ops.redeliveries(messages_batch(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each topic partition's offsets."""
    return ops.offset_gaps(messages_batch(spark, data_dir))


def partition_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per topic partition and minute of broker time."""
    m = messages_batch(spark, data_dir)
    return (
        m.select("topic", "partition", floor_timestamp("timestamp", 60).alias("minute"), F.coalesce(F.octet_length("value"), F.lit(0)).alias("b"))
        .groupBy("topic", "partition", "minute")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("b").cast("bigint").alias("bytes"))
    )


def offset_ranges_per_batch(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The offset range of each topic partition every micro-batch consumed.

    The stream records, next to each batch's output, from and until offsets
    and the row count per topic partition (partitions without rows are
    absent). Run over the table as one batch it reports the whole table.
    """
    run = run_folder(spark, "offset_ranges_per_batch")

    def audit(batch: DataFrame, batch_id: int) -> None:
        BatchFolderWriter(f"{run}/ranges", query_id="ranges")(ops.offset_ranges(batch), batch_id)

    stream = messages_stream(spark, data_dir, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(audit), f"{run}/checkpoint")
    ranges = read_changelog(spark, f"{run}/ranges", "topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, rows BIGINT")
    return ranges.select("topic", "partition", "from_offset", "until_offset", "rows")


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End offset, committed position and lag per group and topic partition."""
    return ops.consumer_lag(messages_batch(spark, data_dir), _commits(spark, data_dir))


def committed_position_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current committed position of every group per topic partition."""
    return ops.committed_positions(_commits(spark, data_dir)).select(
        "group_id", "topic", "partition", "committed_offset", "committed_at"
    )


def commit_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return ops.commit_resets(_commits(spark, data_dir))


def processing_delay_report(spark: SparkSession, data_dir: str, goal_seconds: float = 5) -> DataFrame:
    """How long messages waited for each consumer group, per topic and UTC day.

    Counts the messages, those processed, and those processed within
    ``goal_seconds`` of their broker time, with the median and the longest
    delay in seconds. A message is processed at the group's first commit
    beyond it.
    """
    keys = ["group_id", "topic", "day"]
    times = waits.processing_times(messages_batch(spark, data_dir), _commits(spark, data_dir))
    waited = F.unix_micros("processed_at") - F.unix_micros("timestamp")
    delays = times.select("group_id", "topic", utc_date(F.unix_seconds("timestamp")).alias("day"), waited.alias("delay"))
    # written once, as the medians read the counts twice
    path = f"{run_folder(spark, 'processing_delay_report')}/delays"
    delays.groupBy(*keys, "delay").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.groupBy(*keys).agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("processed"),
        F.coalesce(F.sum(F.when(F.col("delay") <= goal_seconds * 1_000_000, F.col("n"))), F.lit(0)).alias("in_time"),
        (F.max("delay") / 1_000_000).alias("max_delay"),
    )
    medians = waits.lower_medians(counts, keys, "delay", "n")
    return totals.join(medians, keys, "left").select(*keys, "messages", "processed", "in_time", (F.col("median") / 1_000_000).alias("median_delay"), "max_delay")


def topic_compacted_view(spark: SparkSession, data_dir: str, topic: str = "staff-feed") -> DataFrame:
    """The topic as a compacted log: newest message per key, NULL payload deletes.

    Newest is the greatest broker timestamp, then partition, then offset.
    """
    m = messages_batch(spark, data_dir).where((F.col("topic") == topic) & F.col("key").isNotNull())
    latest = latest_per_key(m, ["key"], ["timestamp", "partition", "offset"], deleted="value", columns=["key", "value"])
    return latest.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def hot_key_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` message keys with most rows, with their share of all rows.

    Counting is a grouped aggregate with map-side partial counts; the top
    ``k`` are taken per task and merged (a bounded top-k, not a full sort).
    Ties rank by key bytes ascending.
    """
    m = messages_batch(spark, data_dir)
    n = m.select(F.count(F.lit(1))).scalar()
    counts = m.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("key").asc()).limit(int(k))
    order = Window.orderBy(F.col("rows").desc(), F.col("key").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        decode_utf8("key").alias("key"),
        "rows",
        (F.col("rows") / n).alias("share"),
    )


def heavy_hitter_keys_approx(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, from a bounded sketch."""
    m = messages_batch(spark, data_dir)
    hh = heavy_hitters(m, decode_utf8("key"), min_share=min_share)
    return hh.select(F.col("item").alias("key"), "rows", "share")


def resume_from_commits(spark: SparkSession, data_dir: str, group: str = "audit-job") -> DataFrame:
    """Restart a consumer at its group's committed positions.

    The start of each topic partition is the group's latest committed
    offset, or the partition's earliest offset if the group never committed
    there; the stream then reads only messages at or after it. For a broker
    source the same positions become ``startingOffsets`` (see
    :func:`tallyflow.sources.topics.starting_offsets_json`).
    """
    starts = ops.start_positions(messages_batch(spark, data_dir), _commits(spark, data_dir), group)
    unread = ops.messages_from(messages_stream(spark, data_dir), starts)
    run = run_folder(spark, "resume_from_commits")
    run_until_caught_up(decode_payloads(unread).writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint")
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{run}/out")


# Reference SQL (DuckDB) for the feed audits.
RECORD_SHAPE_CENSUS_SQL = (
    "WITH " + PARSED_MESSAGES_SQL + "\nSELECT topic, CAST(len(f) AS INTEGER) AS field_count, count(*) AS rows FROM parsed_messages GROUP BY 1, 2"
)
REDELIVERY_REPORT_SQL = (
    'SELECT topic, "partition", "offset", count(*) AS copies FROM topic_messages GROUP BY 1, 2, 3 HAVING count(*) > 1'
)
OFFSET_GAP_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
s AS (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS present,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE prev IS NOT NULL AND "offset" > prev + 1) AS gaps
FROM s GROUP BY 1, 2"""
PARTITION_THROUGHPUT_PER_MINUTE_SQL = """
SELECT topic, "partition", date_trunc('minute', "timestamp") AS minute, count(*) AS rows,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM topic_messages GROUP BY 1, 2, 3"""
OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS rows
FROM topic_messages GROUP BY 1, 2"""
COMMITTED_POSITION_CURRENT_SQL = """
SELECT group_id, topic, "partition", committed_offset, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM offset_commits) WHERE rn = 1"""
CONSUMER_LAG_REPORT_SQL = """
WITH c AS (""" + COMMITTED_POSITION_CURRENT_SQL + """),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_messages GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.end_offset,
       (SELECT count(*) FROM d WHERE d.topic = c.topic AND d."partition" = c."partition" AND d."offset" >= c.committed_offset) AS lag
FROM c LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition" """
COMMIT_RESETS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM offset_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, committed_offset DESC) AS previous_offset FROM d)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset, previous_offset - committed_offset AS rewind
FROM l WHERE committed_offset < previous_offset"""
PROCESSING_DELAY_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
g AS (SELECT DISTINCT group_id, topic, "partition" FROM offset_commits),
w AS (SELECT group_id, topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
             (SELECT min(epoch_us(committed_at)) FROM offset_commits c WHERE c.group_id = g.group_id AND c.topic = m.topic
              AND c."partition" = m."partition" AND c.committed_offset > m."offset") - epoch_us("timestamp") AS delay
      FROM m JOIN g USING (topic, "partition"))
SELECT group_id, topic, day, count(*) AS messages, count(delay) AS processed, count(*) FILTER (WHERE delay <= 5000000) AS in_time,
       quantile_disc(delay, 0.5) / 1e6 AS median_delay, max(delay) / 1e6 AS max_delay
FROM w GROUP BY ALL"""
INVALID_UTF8_MESSAGES_SQL = """
SELECT topic, "partition", "offset", CAST(octet_length(value) AS INTEGER) AS bytes
FROM topic_messages WHERE value IS NOT NULL AND try(decode(value)) IS NULL"""


BATCH_SIZES_SCHEMA = "batch_id BIGINT, rows BIGINT"


def drain_backlog(spark: SparkSession, stream: DataFrame, job: str = "drain_backlog") -> DataFrame:
    """Run a capped stream until caught up, recording the messages each
    micro-batch read; returns one row per batch that read data."""
    sizes: dict[int, int] = {}

    def record(batch: DataFrame, batch_id: int) -> None:
        sizes[int(batch_id)] = batch.count()

    run_until_caught_up(stream.writeStream.foreachBatch(record), f"{run_folder(spark, job)}/checkpoint")
    return spark.createDataFrame([(batch_id, rows) for batch_id, rows in sizes.items() if rows], BATCH_SIZES_SCHEMA)


def rate_limited_backfill(spark: SparkSession, messages_path: str, max_files_per_trigger: int = 1, servers: str | None = None, topics: str | None = None, max_per_batch: int = 10_000) -> DataFrame:
    """Drain a topic backlog in bounded micro-batches.

    From brokers (``servers``) each trigger reads at most ``max_per_batch``
    messages; from a landed topic folder at most ``max_files_per_trigger``
    files (land the topic with at most ``max_per_batch`` records per file
    for the same cap). Returns the messages read per batch.
    """
    from tallyflow.sources.topics import read_message_files, read_topic

    if servers:
        stream = read_topic(spark, servers, topics or "", starting="earliest", max_offsets_per_trigger=max_per_batch)
    else:
        stream = read_message_files(spark, messages_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    return drain_backlog(spark, stream, "rate_limited_backfill")
