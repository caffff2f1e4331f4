"""Validation of the feed against configured column rules, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.config import run_folder, under
from tallyflow.operators.quality import RuleSet, clean_side, dirty_side, load_rule_set, with_reason
from tallyflow.plans.common import PARSED_MESSAGES_SQL, messages_batch, messages_stream
from tallyflow.sources.tables import load
from tallyflow.sources.topics import payload_text
from tallyflow.streaming.runner import run_until_caught_up

RULES = "column_rules"
POSITION = ["topic", "partition", "offset"]
DIRTY_SCHEMA = "topic STRING, partition INT, offset BIGINT, raw STRING, reason STRING"


def rule_set(spark: SparkSession, data_dir: str, rule_id: int = 1) -> RuleSet:
    return load_rule_set(load(spark, data_dir, RULES), rule_id)


def validated_messages(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Broker rows with decoded ``text`` and the validation ``reason``."""
    return with_reason(payload_text(messages, POSITION), "text", rules.rules)


def record_validation(spark: SparkSession, data_dir: str, rule_id: int = 1) -> DataFrame:
    """Every message with the first rule it fails (NULL when clean)."""
    rules = rule_set(spark, data_dir, rule_id)
    return validated_messages(messages_batch(spark, data_dir), rules).select(*POSITION, "reason")


def clean_records(spark: SparkSession, data_dir: str, rule_id: int = 1) -> DataFrame:
    """Messages passing every rule, bound to the rule set's column names."""
    rules = rule_set(spark, data_dir, rule_id)
    return clean_side(validated_messages(messages_batch(spark, data_dir), rules), "text", rules.rules, POSITION)


def quarantine_reason_counts(spark: SparkSession, data_dir: str, rule_id: int = 1) -> DataFrame:
    """Messages per validation outcome (NULL for clean)."""
    return record_validation(spark, data_dir, rule_id).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_stream(stream: DataFrame, rules: RuleSet, path: str, checkpoint: str) -> None:
    """Run a stream that saves every rejected message to ``path`` (when the
    rule set saves dirty records) and stops for none of them."""
    dirty = dirty_side(validated_messages(stream, rules), "text", POSITION)
    if rules.saves_dirty:
        run_until_caught_up(dirty.writeStream.format("parquet").option("path", path), checkpoint)
    else:
        run_until_caught_up(dirty.writeStream.format("noop"), checkpoint)


def dirty_quarantine(spark: SparkSession, data_dir: str, rule_id: int = 1, storage_root: str | None = None) -> DataFrame:
    """Quarantine side of the split, as a stream.

    With ``drop_dirty`` 1 the failing messages (raw text and reason) are
    saved to the configured dirty path, placed below ``storage_root``
    (default: this run's folder), and returned; with 0 they are discarded
    and the result is empty.
    """
    rules = rule_set(spark, data_dir, rule_id)
    run = run_folder(spark, "dirty_quarantine")
    root = storage_root if storage_root is not None else f"{run}/storage"
    path = under(root, rules.dirty_save_path or "quarantine")
    quarantine_stream(messages_stream(spark, data_dir), rules, path, f"{run}/checkpoint")
    if not rules.saves_dirty:
        return spark.createDataFrame([], DIRTY_SCHEMA)
    return spark.read.schema(DIRTY_SCHEMA).parquet(path)


# Reference SQL (DuckDB) for validation under rule set 1.

RECORD_VALIDATION_SQL = "WITH " + PARSED_MESSAGES_SQL + """,
r AS (SELECT DISTINCT name, pattern, position FROM column_rules WHERE id = 1),
n AS (SELECT count(*) AS arity FROM r),
m AS (SELECT row_number() OVER () AS rid, * FROM parsed_messages),
fails AS (SELECT m.rid, min(r.position) AS pos FROM m, n, r
          WHERE m.f IS NOT NULL AND len(m.f) = n.arity AND NOT regexp_full_match(m.f[r.position], r.pattern) GROUP BY m.rid)
SELECT topic, "partition", "offset",
       CASE WHEN m.text IS NULL THEN 'null_payload' WHEN len(m.f) <> n.arity THEN 'arity'
            WHEN fails.pos IS NOT NULL THEN 'pattern:' || (SELECT name FROM r WHERE r.position = fails.pos) END AS reason
FROM m CROSS JOIN n LEFT JOIN fails USING (rid)"""
QUARANTINE_REASON_COUNTS_SQL = "SELECT reason, count(*) AS rows FROM (" + RECORD_VALIDATION_SQL + ") GROUP BY reason"
