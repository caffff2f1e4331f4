"""Metadata checks and SQL chains on small made-up metadata tables."""

from __future__ import annotations

from conftest import rows_of

from tallyflow.plans.pipeline import SqlStep, sql_chain, sql_session, task_config_check


def _write(spark, folder, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")


def test_task_config_check_finds_every_problem(spark, scratch):
    # made-up job metadata: task 1 is well formed, the others each break a rule
    _write(spark, scratch, "task_specs", [
        (1, 1, 1, 1, 0, 1, "cumulative"),
        (2, 9, 2, 2, 0, 0, "per_batch"),
        (3, 1, 7, 7, 0, 0, "per_batch"),
    ], "id int, streaming_conf_id int, streaming_col_id int, streaming_sql_id int, process_id int, process_status int, mode string")
    _write(spark, scratch, "topic_conns", [(1, "t", "b:9092", "app", None)],
           "id int, topic_name string, bootstrap_server string, app_name string, conf string")
    _write(spark, scratch, "column_rules", [
        (1, "a", ".+", "v", 0, None, 1), (1, "b", "[0-9]+", "v", 0, None, 2),
        (2, "a", "([0-9]", "w", 1, None, 1), (2, "b", ".*", "w", 1, None, 3),
    ], "id int, name string, pattern string, temp_view string, drop_dirty int, dirty_save_path string, position int")
    _write(spark, scratch, "sql_steps", [
        (1, "select a from v", "r1", 0, 1),
        (2, "select a from w", "r2", None, 1), (2, "select a from r2", "r3", 3, 1),
    ], "id int, spark_sql string, res_table string, res_save_type int, position int")
    got = rows_of(task_config_check(spark, scratch))
    assert got == [
        (1, 2, 1, ""),
        (2, 2, 2, "bad_pattern,no_conn,no_dirty_path,position_gap"),
        (3, 0, 0, "no_columns,no_steps"),
    ]


def test_sql_chain_reads_earlier_steps_and_casts_leniently(spark):
    session = sql_session(spark)
    session.createDataFrame([("10", "ann"), (" 20", "bo"), ("10.0", "cy"), ("zz", "di")], "dno string, ename string").createOrReplaceTempView("members")
    session.createDataFrame([(10, "sales"), (20, "ops")], "id int, name string").createOrReplaceTempView("departments")
    steps = [
        SqlStep(3, 1, "select d.name as dno, m.ename from members m join departments d on d.id = m.dno", "named", None),
        SqlStep(3, 2, "select dno, count(*) as members from named group by dno", "counts", 1),
    ]
    with sql_chain(session, steps) as results:
        assert rows_of(results[-1][1]) == [("ops", 1), ("sales", 2)]


def test_sql_step_with_several_readers_is_computed_once(spark):
    session = sql_session(spark)
    calls = spark.sparkContext.accumulator(0)
    session.udf.register("counted", lambda x: calls.add(1) or x, "long")
    steps = [
        SqlStep(1, 1, "select counted(id) as id from range(10)", "first", 0),
        SqlStep(1, 2, "select sum(id) as total from FIRST", "totals", 0),
        SqlStep(1, 3, "select id * total as share from first cross join totals", "shares", 0),
    ]
    with sql_chain(session, steps) as results:
        assert [len(df.collect()) for _, df in results] == [10, 1, 10]
    assert calls.value == 10
    assert not any(df.is_cached for _, df in results)
