"""Message topics: Kafka readers and Kafka-shaped message folders.

A topic is read either from brokers (the ``kafka`` source) or from a folder
of Parquet files holding the broker's row layout (a landed copy of the
topic, a replay archive or a test fixture). Both give the same columns, so
every downstream transform is shared.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.records import decode_utf8
from tallyflow.sources.files import read_parquet_stream

# The row layout of Spark's Kafka source.
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
POSITION = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    servers: str,
    topics: str | Iterable[str],
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    group_prefix: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one or more topics as a stream of broker rows.

    ``starting`` is ``earliest``, ``latest`` or a JSON offsets map such as
    :func:`starting_offsets_json` builds. ``max_offsets_per_trigger`` caps
    the messages each micro-batch reads, so a backlog drains in bounded
    batches. Offsets that the broker no longer has fail the stream, unless
    ``options`` says otherwise. Needs the Kafka connector on the classpath.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", names)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_message_files(
    spark: SparkSession,
    path: str,
    stream: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landed topic (Parquet in the broker row layout).

    ``path`` is a folder of files or one file. As a stream, new files are
    picked up as they land; ``max_files_per_trigger`` bounds each batch.
    """
    if not stream:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return read_parquet_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Position plus key and value decoded as UTF-8 text (U+FFFD for bad bytes)."""
    return messages.select(
        "topic", "partition", "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def payload_text(messages: DataFrame, keep: Iterable[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Kept columns plus the decoded payload as ``text``."""
    return messages.select(*keep, decode_utf8("value").alias("text"))


def starting_offsets_json(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, partition, offset) rows.

    Positions are one row per topic partition, so this is bounded by the
    topic layout, not by data volume.
    """
    out: dict[str, dict[str, int]] = {}
    for r in positions.select("topic", "partition", "offset").collect():
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["offset"])
    return json.dumps(out, sort_keys=True)


def message_rows(df: DataFrame, topic: str, key: str = "key", value: str = "value", partitions: int = 1) -> DataFrame:
    """Shape (key, value) text rows as broker rows for a file-backed topic.

    The partition is a hash of the key, as a broker's default partitioner
    assigns it; offsets are unique and increase within each partition.
    """
    keyed = df.select(F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("key"), F.lit(int(partitions))))
    return keyed.select(
        "key", "value",
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
