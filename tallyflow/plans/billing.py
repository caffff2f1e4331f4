"""Billing extract jobs: the load projection and revenue reports.

Billing records are 43 text columns. Times are ``yyyyMMddHHmmss`` text read
strictly as UTC; amounts are cents as text, read leniently (outer white
space ignored, unreadable text NULL).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.config import run_folder, table_name
from tallyflow.functions.numbers import to_major_units
from tallyflow.functions.times import COMPACT_TIME_FORMAT, epoch_seconds, utc_date
from tallyflow.operators.aggregates import calendar_sum
from tallyflow.operators.latest import first_per_key
from tallyflow.sinks.files import publish_parquet
from tallyflow.sinks.tables import create_table_if_absent
from tallyflow.sources.tables import attach_parquet, load

BILLING = "billing_records"

# The 43 columns of a billing extract, in file order.
BILLING_COLUMNS = (
    "type op_time msisdn service_id consumecode sp_id service_ip receiver_id channel_id user_agent_id "
    "access_channel_id is_card_consume web_id return_code package_id isprotect deviceid sms_cmd "
    "user_fakeid province_id sdksession_id sdkversion charge_policy charge_route msgid tarnsid apkstatus "
    "security_level defaultprice realdeductprice cpparam confirm_time response_time return_point "
    "cost_time imsi service_code pay_source url_return_code game_type trace_unique_id order_id request_time"
).split()

SUCCESS_CODE = "0"


def billing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, BILLING)


def billing_projection(records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """42 columns passed through; ``realdeductprice`` divided by 100 in place
    (a double, fraction kept, unreadable NULL); ``sum_date`` = ``as_of``."""
    cols = [to_major_units("realdeductprice").alias(c) if c == "realdeductprice" else F.col(c) for c in BILLING_COLUMNS]
    return records.select(*cols, F.lit(as_of).cast("timestamp").alias("sum_date"))


def billing_load_projection(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, target: str | None = None) -> DataFrame:
    """Project the raw extract and append it to a target table, created if
    absent; returns the table. ``as_of`` defaults to the job's start time."""
    stamp = as_of or dt.datetime.now(dt.timezone.utc)
    projected = billing_projection(billing_records(spark, data_dir), stamp)
    name = target or table_name("billing_load")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in projected.schema.fields)
    create_table_if_absent(spark, name, ddl, f"{run_folder(spark, 'billing_load_projection')}/table")
    projected.write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _request_seconds(col: str = "request_time"):
    return epoch_seconds(col, COMPACT_TIME_FORMAT)


def billing_calendar_totals(spark: SparkSession, data_dir: str, pattern: str = "%Y-%m") -> DataFrame:
    """Rows and revenue per calendar period of the request time, named by a
    MySQL date-format pattern; unreadable times form a NULL period."""
    r = billing_records(spark, data_dir)
    return calendar_sum(r, _request_seconds(), pattern, to_major_units("realdeductprice"))


def billing_daily_revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, successes and successful revenue per UTC request day and province."""
    r = billing_records(spark, data_dir)
    ok = F.col("return_code") == F.lit(SUCCESS_CODE)
    return (
        r.select(
            utc_date(_request_seconds()).alias("day"),
            "province_id",
            F.coalesce(ok, F.lit(False)).alias("ok"),
            to_major_units("realdeductprice").alias("amount"),
        )
        .groupBy("day", "province_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("ok"), F.lit(1))).alias("successes"),
            F.sum(F.when(F.col("ok"), F.col("amount"))).cast("double").alias("revenue"),
        )
    )


def billing_failure_rates_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of attempts per channel whose return code is not exactly ``0``."""
    r = billing_records(spark, data_dir)
    failed = F.coalesce(F.col("return_code") != F.lit(SUCCESS_CODE), F.lit(True))
    return (
        r.groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(failed, F.lit(1))).alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("rows"))
    )


def billing_order_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest submission per order id: greatest request time (as text), then
    smallest return code, then smallest trace id (NULLs first); rows still
    tied are ordered by the reported amount and channel, so the choice is
    repeatable even when redelivered rows differ."""
    r = billing_records(spark, data_dir)
    return first_per_key(
        r,
        ["order_id"],
        [("request_time", "desc"), ("return_code", "asc"), ("trace_unique_id", "asc"),
         ("realdeductprice", "asc"), ("channel_id", "asc")],
        ["request_time", "return_code", "realdeductprice", "channel_id"],
    )


def billing_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in more than one row: rows, distinct rows (all columns, NULLs
    equal) and distinct non-NULL return codes.

    Rows are first collapsed to distinct rows with counts (grouping on every
    column spreads even a hot order over many tasks), then merged per order.
    """
    r = billing_records(spark, data_dir)
    distinct_rows = r.groupBy(*BILLING_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        distinct_rows.groupBy("order_id")
        .agg(
            F.sum("__copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("return_code").alias("outcomes"),
        )
        .where(F.col("rows") > 1)
    )


def settle_providers(records: DataFrame) -> DataFrame:
    """What is due to each provider per month, and what must be refunded.

    Equal rows count once. A charge is a successful row with a price above
    zero. An order's earliest charge is due; its other charges are repeats.
    ``month`` is that of the charge, NULL if its time is unreadable.

    Charges are first summed per order, provider and month, so an order with
    very many rows reaches the choice of its earliest charge as a few sums.
    """
    priced = records.distinct().withColumn("amount", to_major_units("realdeductprice"))
    charges = priced.where((F.col("return_code") == SUCCESS_CODE) & (F.col("amount") > 0) & ~F.isnan("amount"))
    place = [part for c in ("request_time", "trace_unique_id", "amount", "sp_id") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    month = F.substring(utc_date(_request_seconds()).cast("string"), 1, 7)
    sums = charges.groupBy("order_id", "sp_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("charged"), F.min(F.struct(*place)).alias("first")
    )
    is_due = F.col("first") == F.min("first").over(Window.partitionBy("order_id"))
    due = F.when(F.col("is_due"), F.col("first.amount")).otherwise(0.0)
    repeats = F.col("charges") - F.col("is_due").cast("bigint")
    return (
        sums.withColumn("is_due", is_due)
        .groupBy("sp_id", "month")
        .agg(
            F.sum(F.col("is_due").cast("bigint")).alias("orders"),
            F.sum(due).alias("due"),
            F.sum(repeats).alias("repeats"),
            F.sum(F.when(repeats > 0, F.col("charged") - due).otherwise(0.0)).alias("refund"),
        )
    )


def provider_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly settlement per service provider over the whole extract."""
    return settle_providers(billing_records(spark, data_dir))


def parquet_publish_attach(spark: SparkSession, data_dir: str, path: str | None = None, view: str = "billing_shared") -> DataFrame:
    """Publish the extract as compressed Parquet at a new shared path, then
    attach it as a view from a separate session and read it back.

    The write fails, leaving the path untouched, if the path exists.
    """
    target = path or f"{run_folder(spark, 'parquet_publish_attach')}/billing"
    publish_parquet(billing_records(spark, data_dir), target)
    return attach_parquet(spark.newSession(), target, view)


# Reference SQL (DuckDB) for the billing reports.
_REQUEST_TS = (
    "CASE WHEN regexp_full_match(request_time, '[0-9]{14}') THEN try_strptime(request_time, '%Y%m%d%H%M%S') END"
)
_AMOUNT = "try_cast(trim(realdeductprice) AS DOUBLE) / 100"
BILLING_DAILY_REVENUE_BY_PROVINCE_SQL = f"""
SELECT CAST({_REQUEST_TS} AS DATE) AS day, province_id, count(*) AS rows,
       count(*) FILTER (WHERE return_code = '0') AS successes,
       sum({_AMOUNT}) FILTER (WHERE return_code = '0') AS revenue
FROM billing_records GROUP BY 1, 2"""
BILLING_FAILURE_RATES_BY_CHANNEL_SQL = """
SELECT channel_id, count(*) AS rows, count(*) FILTER (WHERE return_code IS DISTINCT FROM '0') AS failures,
       count(*) FILTER (WHERE return_code IS DISTINCT FROM '0') / count(*) AS failure_rate
FROM billing_records GROUP BY 1"""
BILLING_CALENDAR_TOTALS_SQL = f"""
SELECT strftime({_REQUEST_TS}, '%Y-%m') AS period, count(*) AS rows, sum({_AMOUNT}) AS revenue
FROM billing_records GROUP BY 1"""
BILLING_ORDER_LATEST_SQL = """
SELECT order_id, request_time, return_code, realdeductprice, channel_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY request_time DESC, return_code ASC NULLS FIRST,
                                trace_unique_id ASC NULLS FIRST, realdeductprice ASC NULLS FIRST,
                                channel_id ASC NULLS FIRST) AS rn
  FROM billing_records) WHERE rn = 1"""
BILLING_DUPLICATE_ORDERS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM billing_records GROUP BY ALL)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, count(DISTINCT return_code) AS outcomes
FROM d GROUP BY order_id HAVING sum(copies) > 1"""
PROVIDER_SETTLEMENT_SQL = f"""
WITH charges AS (
  SELECT sp_id, order_id, strftime({_REQUEST_TS}, '%Y-%m') AS month, {_AMOUNT} AS amount,
         row_number() OVER (PARTITION BY order_id ORDER BY request_time, trace_unique_id NULLS LAST, {_AMOUNT}, sp_id NULLS LAST) AS place
  FROM (SELECT DISTINCT * FROM billing_records) WHERE return_code = '0' AND {_AMOUNT} > 0)
SELECT sp_id, month, count(*) FILTER (WHERE place = 1) AS orders, coalesce(sum(amount) FILTER (WHERE place = 1), 0) AS due,
       count(*) FILTER (WHERE place > 1) AS repeats, coalesce(sum(amount) FILTER (WHERE place > 1), 0) AS refund
FROM charges GROUP BY 1, 2"""
