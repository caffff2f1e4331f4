"""Department rollups against their reference SQL and against each other."""

from __future__ import annotations

from conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of

from tallyflow.plans import rollups


def test_stream_rollup_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    expected = duck_rows(duck(folder), rollups.DEPARTMENT_BUCKET_TOTALS_SQL)
    assert_same_rows(rows_of(rollups.dept_salary_rollup(spark, folder)), expected)


def test_batch_and_salted_rollups_agree(spark):
    folder = data_dir("sf0.01")
    batch = rows_of(rollups.dept_salary_rollup_batch(spark, folder))
    assert_same_rows(rows_of(rollups.salted_dept_rollup(spark, folder, salts=7)), batch)
