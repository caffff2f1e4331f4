"""Running sums per key for the three-field records ``a,b,c`` of the feed.

``a`` is the key (compared exactly; the empty string is a key), ``b`` an
amount read as a double, ``c`` is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.config import run_folder
from tallyflow.operators.aggregates import keyed_sum
from tallyflow.plans.common import PARSED_MESSAGES_SQL, keyed_amounts, messages_stream
from tallyflow.sinks.keyvalue import KeyValueTable
from tallyflow.sources.topics import POSITION
from tallyflow.streaming.changelog import BatchFolderWriter, current_from_changelog, read_changelog
from tallyflow.streaming.deliveries import first_deliveries
from tallyflow.streaming.runner import run_until_caught_up

KEY_TOTALS_SCHEMA = "a STRING, total DOUBLE"


def key_totals(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Sum of ``b`` per key ``a`` (batch or stream)."""
    if dedupe:
        messages = first_deliveries(messages.select(*POSITION, "value"))
    return keyed_sum(keyed_amounts(messages).select("a", "b"), ["a"], "b")


def _run_totals(spark: SparkSession, totals: DataFrame, job: str) -> DataFrame:
    run = run_folder(spark, job)
    sink = BatchFolderWriter(f"{run}/changelog", query_id=job)
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(sink), f"{run}/checkpoint")
    log = read_changelog(spark, f"{run}/changelog", KEY_TOTALS_SCHEMA)
    return current_from_changelog(log, ["a"], ["a", "total"])


def keyed_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: running sum per key over all history (update mode,
    checkpointed); returns the current totals."""
    return _run_totals(spark, key_totals(messages_stream(spark, data_dir)), "keyed_running_sum")


def keyed_sum_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running sum counting each broker message (topic, partition,
    offset) once, so redelivered copies add nothing."""
    return _run_totals(spark, key_totals(messages_stream(spark, data_dir), dedupe=True), "keyed_sum_exactly_once")


def key_totals_to_kv(spark: SparkSession, data_dir: str, store: KeyValueTable | None = None) -> DataFrame:
    """Upsert the running per-key totals into a key-value store.

    Every trigger's updated totals are put as one batch, a file per
    partition, and replace what a replayed batch put before; a NULL total is
    stored as an absent value. Returns the store's contents read back.
    """
    run = run_folder(spark, "key_totals_to_kv")
    kv = store or KeyValueTable(f"{run}/store")

    def sink(batch: DataFrame, batch_id: int) -> None:
        kv.put(batch, ["a"], "total", batch_id)

    totals = key_totals(messages_stream(spark, data_dir))
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(sink), f"{run}/checkpoint")
    return kv.read(spark, key_names=["a"], value_name="total", value_type="double")


# Reference SQL (DuckDB) for the per-key totals.
KEY_TOTALS_SQL = (
    "WITH " + PARSED_MESSAGES_SQL + "\n"
    "SELECT f[1] AS a, sum(try_cast(trim(f[2]) AS DOUBLE)) AS total FROM parsed_messages WHERE len(f) = 3 GROUP BY 1"
)
KEY_TOTALS_EXACTLY_ONCE_SQL = KEY_TOTALS_SQL.replace(
    "FROM topic_messages", 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)'
)
