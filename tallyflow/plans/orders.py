"""Running revenue from a stream of orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.config import run_folder
from tallyflow.plans.pipeline import sql_session
from tallyflow.sources.files import read_parquet_stream
from tallyflow.sources.tables import dataset_path, load, register_lookups, tables_version
from tallyflow.streaming.changelog import BatchFolderWriter, current_from_changelog, read_changelog
from tallyflow.streaming.runner import run_planned

LOOKUPS = ("customer", "nation", "region")
REVENUE_KEYS = ["region", "day"]
# The job's SQL step. It is plain enough for other engines, so tests compare results with it.
REGION_REVENUE_SQL = """
SELECT r_name AS region, CAST(o_orderdate AS DATE) AS day, count(*) AS orders, sum(o_totalprice) AS revenue
FROM orders
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
GROUP BY r_name, CAST(o_orderdate AS DATE)"""


def region_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    lookups: Sequence[str] = LOOKUPS,
    sql: str = REGION_REVENUE_SQL,
    orders_path: str | None = None,
    storage_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Number of orders and revenue per region and day, kept as running totals.

    ``lookups`` are the tables that ``sql`` may join by name. Orders without a
    customer, nation or region are dropped; those without a date are a day of
    their own. Every trigger emits the totals it changed; lookup tables may be
    rewritten while the job runs. A run with the
    ``storage_root`` of an earlier one resumes from its checkpoint.
    """
    session = sql_session(spark)
    schema = load(session, data_dir, "orders").schema

    def plan() -> DataFrame:
        register_lookups(session, data_dir, lookups)
        orders = read_parquet_stream(session, orders_path or dataset_path(data_dir, "orders"), schema, max_files_per_trigger)
        orders.createOrReplaceTempView("orders")
        return session.sql(sql)

    root = storage_root or run_folder(spark, "region_revenue_stream")
    run_planned(plan, BatchFolderWriter(f"{root}/changelog", "revenue"), f"{root}/checkpoint", "update", tables_version(session, data_dir, lookups))
    totals = plan().schema
    log = read_changelog(spark, f"{root}/changelog", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in totals))
    return current_from_changelog(log, REVENUE_KEYS, totals.names)
