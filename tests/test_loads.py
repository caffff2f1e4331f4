"""What loads and splits deliver, compared with the rows that went in."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir, rows_of

from tallyflow.plans import billing, enrichment, pipeline, validation
from tallyflow.sources.tables import load


def test_clean_and_dirty_records_make_up_the_input(spark):
    folder = data_dir("sf0.001")
    place = ["topic", "partition", "offset"]
    clean, dirty = validation.clean_records(spark, folder), validation.dirty_quarantine(spark, folder)
    both = clean.select(*place).union(dirty.select(*place))
    assert rows_of(both) == rows_of(load(spark, folder, "topic_messages").select(*place))
    assert dirty.where("reason IS NULL").isEmpty()


def test_billing_load_keeps_every_row_and_stamps_it(spark):
    folder, stamp = data_dir("sf0.001"), dt.datetime(2026, 3, 2, 10, 0)
    loaded = billing.billing_load_projection(spark, folder, as_of=stamp)
    records = load(spark, folder, "billing_records")
    assert loaded.columns == [*records.columns, "sum_date"]
    others = [c for c in records.columns if c != "realdeductprice"]
    assert rows_of(loaded.select(*others)) == rows_of(records.select(*others))
    assert [r.sum_date for r in loaded.select("sum_date").distinct().collect()] == [stamp]


def test_published_billing_is_the_extract(spark):
    folder = data_dir("sf0.001")
    assert rows_of(billing.parquet_publish_attach(spark, folder)) == rows_of(load(spark, folder, "billing_records"))


def test_every_configured_step_is_routed_by_its_save_code(spark):
    sinks = {(r.sql_id, r.position): (r.sink, r.delivered) for r in pipeline.result_routing(spark, data_dir("sf0.001")).collect()}
    assert sinks == {
        (1, 1): ("table", True),
        (2, 1): ("key_value", True),
        (3, 1): ("view", True),
        (3, 2): ("table", True),
        (3, 3): ("database", False),
        (4, 1): ("files", True),
    }


def test_enriched_members_carry_each_matching_name(spark):
    names = spark.createDataFrame([(10, "a"), (10, "b"), (20, None)], "id int, name string")
    rows = [(b"10,ann",), (b" 20,bo",), (b"99,cy",), (b"10,x,1",)]
    batch = spark.createDataFrame(rows, "value binary")
    assert rows_of(enrichment.enrich_members(batch, names)) == sorted([("a", "ann"), ("b", "ann"), (None, "bo")], key=repr)
