"""Metadata-driven stream jobs: source, column rules, SQL chain and sinks.

A task row points at a topic connection, a column rule set and a list of
SQL steps. The rule set names the record shape and the view it is exposed
as; each step's SQL reads the views of the steps before it (by
``res_table``) and the dimension tables; each step's result goes to the sink
its save code names: 0 table, 1 relational database, 2 key-value store,
3 files, NULL view only.

User SQL runs in its own session with Spark's lenient (non-ANSI) casting,
so text compared with numbers and sums of text amounts read bad values as
NULL rather than failing, and in UTC. A ``cumulative`` task runs its SQL
over the stream as one running aggregate (update mode); a ``per_batch``
task runs the whole chain on every micro-batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.config import run_folder, table_name, under
from tallyflow.functions.records import bind_fields, split_fields
from tallyflow.operators.quality import RuleSet, clean_side, dirty_side, load_rule_set
from tallyflow.plans.common import BUCKET_SQL, DEPARTMENTS, EMPLOYEE_EVENTS_SQL, MESSAGES, PARSED_MESSAGES_SQL, WHOLE_NUMBER_SQL
from tallyflow.plans.validation import validated_messages
from tallyflow.sinks.files import write_files
from tallyflow.sinks.keyvalue import KeyValueTable
from tallyflow.sinks.tables import create_table_if_absent, insert_batch_partition
from tallyflow.sources.files import write_marker
from tallyflow.sources.tables import dataset_path, load, register_lookups, tables_version
from tallyflow.sources.topics import POSITION, payload_text, read_message_files, read_topic
from tallyflow.streaming.changelog import BATCH_COL, BatchFolderWriter, current_from_changelog, read_changelog
from tallyflow.streaming.runner import run_planned

# Lookup tables that configured SQL reads by name, unless a job names others.
LOOKUPS = (DEPARTMENTS,)

SAVE_TABLE, SAVE_DATABASE, SAVE_KEY_VALUE, SAVE_FILES = 0, 1, 2, 3
SINK_NAMES = {SAVE_TABLE: "table", SAVE_DATABASE: "database", SAVE_KEY_VALUE: "key_value", SAVE_FILES: "files"}


@dataclass(frozen=True)
class SqlStep:
    id: int
    position: int
    sql: str
    res_table: str | None
    save_type: int | None


@dataclass(frozen=True)
class Connection:
    id: int
    topics: tuple[str, ...]
    servers: str
    app_name: str
    conf: dict[str, str]


@dataclass(frozen=True)
class Task:
    id: int
    conn_id: int
    rule_id: int
    sql_id: int
    mode: str


@dataclass
class Pipeline:
    task: Task
    connection: Connection | None
    rules: RuleSet
    steps: list[SqlStep] = field(default_factory=list)


def _conf_pairs(text: str | None) -> dict[str, str]:
    return dict(re.findall(r"--conf\s+([^=\s]+)=(\S+)", text or ""))


def load_steps(sql_steps: DataFrame, sql_id: int) -> list[SqlStep]:
    rows = sql_steps.where(F.col("id") == int(sql_id)).distinct().collect()
    steps = [SqlStep(int(r["id"]), int(r["position"]), r["spark_sql"], r["res_table"], None if r["res_save_type"] is None else int(r["res_save_type"])) for r in rows]
    return sorted(steps, key=lambda s: s.position)


def load_pipeline(spark: SparkSession, data_dir: str, task_id: int) -> Pipeline:
    """Read one task's definition from the metadata tables."""
    t = load(spark, data_dir, "task_specs").where(F.col("id") == int(task_id)).collect()
    if not t:
        raise KeyError(f"no task {task_id}")
    r = t[0]
    task = Task(int(r["id"]), int(r["streaming_conf_id"]), int(r["streaming_col_id"]), int(r["streaming_sql_id"]), r["mode"])
    c = load(spark, data_dir, "topic_conns").where(F.col("id") == task.conn_id).collect()
    conn = None
    if c:
        cr = c[0]
        conn = Connection(int(cr["id"]), tuple(x.strip() for x in cr["topic_name"].split(",") if x.strip()), cr["bootstrap_server"], cr["app_name"], _conf_pairs(cr["conf"]))
    rules = load_rule_set(load(spark, data_dir, "column_rules"), task.rule_id)
    steps = load_steps(load(spark, data_dir, "sql_steps"), task.sql_id)
    return Pipeline(task, conn, rules, steps)


def sql_session(spark: SparkSession, ansi: bool = False, time_zone: str = "UTC") -> SparkSession:
    """A session for user SQL: its own views and settings, shared cluster."""
    s = spark.newSession()
    s.conf.set("spark.sql.ansi.enabled", str(bool(ansi)).lower())
    s.conf.set("spark.sql.session.timeZone", time_zone)
    return s


def shape_view(messages: DataFrame, names: list[str]) -> DataFrame:
    """Records of exactly ``len(names)`` fields, bound by name (all strings)."""
    text = payload_text(messages, [])
    arr = split_fields(F.col("text"))
    return text.select(arr.alias("__f")).where(F.size("__f") == len(names)).select(*bind_fields("__f", names))


@contextmanager
def sql_chain(session: SparkSession, steps: list[SqlStep]) -> Iterator[list[tuple[SqlStep, DataFrame]]]:
    """Results of SQL steps run in order, each under its ``res_table`` for later steps.

    A result with several readers (later steps and its own sink) is computed
    once and held until the block ends.
    """
    results, held = [], []
    try:
        for i, step in enumerate(steps):
            df = session.sql(step.sql)
            if step.res_table:
                name = re.compile(rf"\b{re.escape(step.res_table)}\b", re.IGNORECASE)
                readers = sum(bool(name.search(later.sql)) for later in steps[i + 1 :]) + (step.save_type is not None)
                if readers > 1:
                    held.append(df.persist())
                df.createOrReplaceTempView(step.res_table)
            results.append((step, df))
        yield results
    finally:
        for df in held:
            df.unpersist()


class Sinks:
    """Where results of each save code go, below one storage root.

    ``database`` is a callable ``(df, table) -> None`` (e.g. a bound
    :func:`tallyflow.sinks.jdbc.write_jdbc`); without one, results routed
    to a relational database are reported as not delivered.
    """

    def __init__(self, spark: SparkSession, root: str, database: Callable[[DataFrame, str], None] | None = None, file_format: str = "parquet") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.file_format = file_format
        self.tables: dict[str, str] = {}
        self.stores: dict[str, KeyValueTable] = {}

    def table_for(self, res_table: str, df: DataFrame) -> str:
        if res_table not in self.tables:
            name = table_name(res_table)
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            create_table_if_absent(self.spark, name, f"{ddl}, {BATCH_COL} BIGINT", f"{self.root}/tables/{res_table}", partitioned_by=BATCH_COL)
            self.tables[res_table] = name
        return self.tables[res_table]

    def files_path(self, res_table: str) -> str:
        return f"{self.root}/files/{res_table}"

    def store_for(self, res_table: str) -> KeyValueTable:
        return self.stores.setdefault(res_table, KeyValueTable(f"{self.root}/kv/{res_table}"))

    def deliver(self, df: DataFrame, step: SqlStep, batch_id: int = 0) -> dict:
        """Send one step's result to its sink; returns a delivery record."""
        target = step.res_table or f"step_{step.id}_{step.position}"
        code = step.save_type
        record = {"sql_id": step.id, "position": step.position, "res_table": step.res_table, "save_type": code}
        if code is None:
            return {**record, "sink": "view", "target": target, "delivered": True}
        if code == SAVE_TABLE:
            name = self.table_for(target, df)
            insert_batch_partition(df, name, {BATCH_COL: int(batch_id)})
            return {**record, "sink": "table", "target": name, "delivered": True}
        if code == SAVE_FILES:
            path = f"{self.files_path(target)}/batch_id={int(batch_id)}"
            write_files(df, path, self.file_format)
            return {**record, "sink": "files", "target": path, "delivered": True}
        if code == SAVE_KEY_VALUE:
            store = self.store_for(target)
            store.put(df, df.columns[:-1], df.columns[-1], batch_id)
            return {**record, "sink": "key_value", "target": store.folder, "delivered": True}
        if code == SAVE_DATABASE:
            if self.database is None:
                return {**record, "sink": "database", "target": target, "delivered": False}
            self.database(df, target)
            return {**record, "sink": "database", "target": target, "delivered": True}
        raise ValueError(f"unknown save code {code}")


    def current_totals(self, running: DataFrame, step: SqlStep) -> DataFrame | None:
        """What the step's sink holds now of a running aggregate, one row per
        key; None for a sink that cannot be read back here.

        The last column is the total and the others are its key.
        """
        target, keys = step.res_table or f"step_{step.id}_{step.position}", running.columns[:-1]
        if step.save_type == SAVE_TABLE:
            name = self.table_for(target, running)
            self.spark.catalog.refreshTable(name)
            return current_from_changelog(self.spark.table(name), keys, running.columns)
        if step.save_type == SAVE_FILES:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in running.schema.fields)
            log = self.spark.read.schema(f"{schema}, {BATCH_COL} BIGINT").format(self.file_format).load(self.files_path(target))
            return current_from_changelog(log, keys, running.columns)
        if step.save_type == SAVE_KEY_VALUE:
            return self.store_for(target).read(self.spark, keys, running.columns[-1], running.schema[-1].dataType.simpleString())
        return None


def route_results(results: list[tuple[SqlStep, DataFrame]], sinks: Sinks, batch_id: int = 0) -> list[dict]:
    """Deliver every step's result by its save code."""
    return [sinks.deliver(df, step, batch_id) for step, df in results]


def _register_inputs(session: SparkSession, data_dir: str, messages: DataFrame | None, views: Mapping[str, list[str]]) -> None:
    register_lookups(session, data_dir, LOOKUPS)
    msgs = messages if messages is not None else session.read.parquet(dataset_path(data_dir, MESSAGES))
    for view, names in views.items():
        shape_view(msgs, names).createOrReplaceTempView(view)


DELIVERY_SCHEMA = "sql_id INT, position INT, res_table STRING, save_type INT, sink STRING, target STRING, delivered BOOLEAN"


def _chain_job(spark: SparkSession, data_dir: str, sql_id: int, view: str, names: list[str], job: str) -> tuple[SparkSession, list[tuple[SqlStep, DataFrame]], Sinks, list[dict]]:
    session = sql_session(spark)
    _register_inputs(session, data_dir, None, {view: names})
    steps = load_steps(load(session, data_dir, "sql_steps"), sql_id)
    sinks = Sinks(session, run_folder(spark, job))
    with sql_chain(session, steps) as results:
        deliveries = route_results(results, sinks)
    return session, results, sinks, deliveries


def dept_member_counts(spark: SparkSession, data_dir: str, sql_id: int = 3) -> DataFrame:
    """Run step list 3 over the member records: name each member's department,
    keep the named rows, count members per department name; every step is
    registered under its ``res_table`` and delivered by its save code.
    Returns the last step's result."""
    _, results, _, _ = _chain_job(spark, data_dir, sql_id, "members", ["dno", "ename"], "dept_member_counts")
    return results[-1][1]


def dept_event_counts(spark: SparkSession, data_dir: str, sql_id: int = 4) -> DataFrame:
    """Run step list 4 (employee events per department id text) and deliver
    it as files; returns the files read back."""
    session, results, sinks, deliveries = _chain_job(spark, data_dir, sql_id, "emp", ["eno", "ename", "hdate", "sal", "dno"], "dept_event_counts")
    step, df = results[-1]
    path = sinks.files_path(step.res_table or f"step_{step.id}_{step.position}")
    return session.read.schema(df.schema).parquet(path).select(*df.columns)


def result_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configured task's SQL chain once over the whole topic and send
    each step's result to its sink; returns one delivery record per step."""
    session = sql_session(spark)
    sinks = Sinks(session, run_folder(spark, "result_routing"))
    records: list[dict] = []
    for r in load(session, data_dir, "task_specs").orderBy("id").collect():
        p = load_pipeline(session, data_dir, int(r["id"]))
        _register_inputs(session, data_dir, None, {p.rules.temp_view: p.rules.names})
        with sql_chain(session, p.steps) as results:
            records += route_results(results, sinks)
    return session.createDataFrame(records, DELIVERY_SCHEMA)


def task_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every task's metadata before launch.

    Per task: the number of column rules and SQL steps it points at, and the
    sorted problem codes: ``no_conn``, ``no_columns``, ``no_steps``,
    ``bad_pattern`` (not a valid Java regular expression), ``position_gap``
    (positions not 1..n without repeats), ``no_dirty_path`` (saving dirty
    records without a path).
    """
    tasks = load(spark, data_dir, "task_specs")
    conns = load(spark, data_dir, "topic_conns").select(F.col("id").alias("streaming_conf_id")).distinct().withColumn("has_conn", F.lit(True))
    rules = load(spark, data_dir, "column_rules").distinct()
    steps = load(spark, data_dir, "sql_steps").distinct()

    patterns = [r["pattern"] for r in rules.select("pattern").distinct().collect()]
    regex = spark._jvm.java.util.regex.Pattern
    invalid = []
    for p in patterns:
        try:
            regex.compile(p)
        except Exception:
            invalid.append(p)
    bad = F.col("pattern").isin(invalid) if invalid else F.lit(False)

    def positions_ok(df):
        return (F.count(F.lit(1)) == F.count_distinct("position")) & (F.min("position") == 1) & (F.max("position") == F.count(F.lit(1)))

    rule_stats = rules.groupBy(F.col("id").alias("streaming_col_id")).agg(
        F.count(F.lit(1)).alias("columns"),
        F.max(bad.cast("int")).alias("bad_pattern"),
        positions_ok(rules).alias("rule_positions_ok"),
        F.max(((F.col("drop_dirty") == 1) & F.col("dirty_save_path").isNull()).cast("int")).alias("no_dirty_path"),
    )
    step_stats = steps.groupBy(F.col("id").alias("streaming_sql_id")).agg(
        F.count(F.lit(1)).alias("steps"),
        positions_ok(steps).alias("step_positions_ok"),
    )
    j = tasks.join(conns, "streaming_conf_id", "left").join(rule_stats, "streaming_col_id", "left").join(step_stats, "streaming_sql_id", "left")
    cols = F.coalesce("columns", F.lit(0)).cast("bigint")
    stps = F.coalesce("steps", F.lit(0)).cast("bigint")
    codes = F.array(
        F.when(F.col("has_conn").isNull(), F.lit("no_conn")),
        F.when(cols == 0, F.lit("no_columns")),
        F.when(stps == 0, F.lit("no_steps")),
        F.when(F.col("bad_pattern") == 1, F.lit("bad_pattern")),
        F.when((F.col("rule_positions_ok") == F.lit(False)) | (F.col("step_positions_ok") == F.lit(False)), F.lit("position_gap")),
        F.when(F.col("no_dirty_path") == 1, F.lit("no_dirty_path")),
    )
    problems = F.array_join(F.array_sort(F.filter(codes, lambda c: c.isNotNull())), ",")
    return j.select(F.col("id").cast("int").alias("id"), cols.alias("columns"), stps.alias("steps"), problems.alias("problems"))


def apply_settings(session: SparkSession, connection: Connection | None) -> None:
    """Apply a connection's ``--conf`` settings, as far as a running session takes them.

    The others, such as executor memory, are for whoever launches the application.
    """
    for name, value in (connection.conf if connection else {}).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)


def topic_stream(session: SparkSession, connection: Connection | None, landed: str | None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The configured topics as a stream: from a landed copy or, without one, from the connection's brokers."""
    if landed is None:
        return read_topic(session, connection.servers, connection.topics, group_prefix=connection.app_name)
    messages = read_message_files(session, landed, True, max_files_per_trigger)
    return messages.where(F.col("topic").isin(list(connection.topics))) if connection else messages


def run_clean_batches(p: Pipeline, source: Callable[[], DataFrame], root: str, version: Callable[[], object], deliver: Callable[[DataFrame, int], None]) -> None:
    """Run a task's stream until caught up, reading and validating each batch once.

    Rejected records go to the rule set's dirty path, in a folder per batch
    that a replay overwrites, or are discarded. ``deliver`` gets the clean
    ones. ``source`` is called again when ``version`` changes.
    """
    rules = p.rules
    quarantine = under(root, rules.dirty_save_path or f"quarantine/{rules.temp_view}")

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if rules.saves_dirty:
                dirty_side(batch, "text", POSITION).write.mode("overwrite").parquet(f"{quarantine}/{BATCH_COL}={batch_id}")
            deliver(clean_side(batch, "text", rules.rules, []), batch_id)
        finally:
            batch.unpersist()

    run_planned(lambda: validated_messages(source(), rules), split, f"{root}/checkpoint", version=version)


def run_task(session: SparkSession, p: Pipeline, source: Callable[[], DataFrame], root: str, version: Callable[[], object] = lambda: None) -> DataFrame:
    """Run a task until it has caught up with its topics; returns its last step's result.

    The SQL of ``per_batch`` tasks runs on the clean records of each
    micro-batch; their delivered rows are returned. ``cumulative`` tasks
    save the clean records and keep one running aggregate over them, whose
    current totals are returned. Checkpoints and results lie below ``root``: a
    run with the same root goes on where the last one stopped. ``source``
    registers the lookup tables and is called again when ``version`` changes.
    """
    view = p.rules.temp_view
    sinks = Sinks(session, f"{root}/results")
    changelog = BatchFolderWriter(f"{root}/changelog", query_id=f"task{p.task.id}")

    if p.task.mode == "cumulative":
        if len(p.steps) != 1:
            raise ValueError("a cumulative task runs exactly one SQL step (one running aggregate)")
        step = p.steps[0]
        can_read_back = step.save_type in (SAVE_TABLE, SAVE_KEY_VALUE, SAVE_FILES)
        clean = f"{root}/clean"
        # the totals start only when all batches are committed, so they never see one that is written again
        run_clean_batches(p, source, root, version, lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{clean}/{BATCH_COL}={batch_id}"))
        write_marker(session, f"{clean}/_complete")

        def totals() -> DataFrame:
            source()
            records = session.readStream.schema(", ".join(f"`{name}` STRING" for name in p.rules.names)).option("recursiveFileLookup", "true")
            records.parquet(clean).createOrReplaceTempView(view)
            return session.sql(step.sql)

        def deliver(batch: DataFrame, batch_id: int) -> None:
            sinks.deliver(batch, step, batch_id)
            if not can_read_back:
                changelog(batch, batch_id)

        run_planned(totals, deliver, f"{root}/checkpoint-totals", "update", version)
        running = totals()
        if can_read_back:
            return sinks.current_totals(running, step)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in running.schema.fields)
        return current_from_changelog(read_changelog(session, f"{root}/changelog", ddl), running.columns[:-1], running.columns)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view)
        with sql_chain(batch.sparkSession, p.steps) as results:
            route_results(results, sinks, batch_id)
            changelog(results[-1][1], batch_id)

    run_clean_batches(p, source, root, version, per_batch)
    return session.read.parquet(f"{root}/changelog").drop("query_id", BATCH_COL)


def configured_stream_job(
    spark: SparkSession,
    data_dir: str,
    task_id: int = 1,
    storage_root: str | None = None,
    lookups: Sequence[str] = LOOKUPS,
    messages_path: str | None = None,
    from_brokers: bool = False,
) -> DataFrame:
    """Run one configured task as a stream, entirely from its metadata.

    Reads the landed copy of the topics in ``data_dir`` or at
    ``messages_path``, or the connection's own brokers if ``from_brokers``.
    ``lookups`` are the tables that the task's SQL may join by name.
    """
    session = sql_session(spark)
    p = load_pipeline(session, data_dir, task_id)
    apply_settings(session, p.connection)
    landed = None if from_brokers else messages_path or dataset_path(data_dir, MESSAGES)
    root = storage_root or run_folder(spark, f"configured_stream_job_{task_id}")

    def source() -> DataFrame:
        register_lookups(session, data_dir, lookups)
        return topic_stream(session, p.connection, landed)

    return run_task(session, p, source, root, tables_version(session, data_dir, lookups))


RUNNING = 1


def running_tasks_restart(spark: SparkSession, data_dir: str, storage_root: str | None = None, messages_path: str | None = None) -> DataFrame:
    """Restart every task marked as running and return the current totals of all.

    Each task has a session and a folder below ``storage_root`` of its own. If
    the folder holds an earlier run, the task resumes from its positions and
    totals. Returns task_id, group_key (the first column of the task's
    result), bucket (its second key, if any) and total (its last column).
    """
    root = storage_root or run_folder(spark, "running_tasks_restart")
    tasks = load(spark, data_dir, "task_specs").where(F.col("process_status") == RUNNING).select("id", "mode").distinct().orderBy("id").collect()
    totals = spark.createDataFrame([], "task_id INT, group_key STRING, bucket STRING, total DOUBLE")
    for task in tasks:
        held = configured_stream_job(spark, data_dir, task.id, f"{root}/task_{task.id}", messages_path=messages_path)
        if task.mode == "cumulative":
            key, *bucket, total = held.columns
            columns = [F.lit(task.id), F.col(key), F.col(bucket[0]) if bucket else F.lit(None).cast("string"), F.col(total).cast("double")]
            totals = totals.union(held.select(*columns))
    return totals


def _count_column(df: DataFrame) -> str | None:
    """The last column if it holds counts."""
    return df.columns[-1] if df.schema[-1].dataType.typeName() == "long" else None


def configured_batches(spark: SparkSession, data_dir: str, messages_path: str, files_per_trigger: int = 1, task_ids: tuple[int, ...] = (3, 4)) -> DataFrame:
    """Run per-batch tasks as streams and account for all that they deliver.

    Each task reads its connection's topics from ``messages_path``, at most
    ``files_per_trigger`` files per micro-batch, and runs its SQL steps afresh on every batch's clean
    records. Every result with a save code goes to its sink, and its rows are
    counted in a folder of the batch's own, which a replay overwrites.
    Returns task_id, res_table, dno, ename and records over all batches:
    the sum of a step's counts, or its number of rows if it counts nothing.
    """
    session = sql_session(spark)
    run = run_folder(spark, "configured_batches")
    for task_id in task_ids:
        p = load_pipeline(session, data_dir, task_id)
        root = f"{run}/task_{task_id}"
        sinks = Sinks(session, f"{root}/results")

        def source() -> DataFrame:
            register_lookups(session, data_dir, LOOKUPS)
            return topic_stream(session, p.connection, messages_path, files_per_trigger)

        def deliver(batch: DataFrame, batch_id: int) -> None:
            batch.createOrReplaceTempView(p.rules.temp_view)
            with sql_chain(batch.sparkSession, p.steps) as results:
                saved = [(step, df, _count_column(df)) for step, df in results if step.save_type is not None]
                # counts are few rows made from the whole batch, and both their sink and the account read them
                held = [df.persist() for _, df, counts in saved if counts and not df.is_cached]
                try:
                    route_results([(step, df) for step, df, _ in saved], sinks, batch_id)
                    for step, df, counts in saved:
                        rows = df.select(
                            F.col("dno").cast("string").alias("dno"),
                            (F.col("ename") if "ename" in df.columns else F.lit(None)).cast("string").alias("ename"),
                            (F.col(counts) if counts else F.lit(1)).cast("bigint").alias("records"),
                        )
                        BatchFolderWriter(f"{run}/delivered", f"{task_id}-{step.res_table}")(rows.groupBy("dno", "ename").agg(F.sum("records").alias("records")), batch_id)
                finally:
                    for df in held:
                        df.unpersist()

        run_clean_batches(p, source, root, tables_version(session, data_dir, LOOKUPS), deliver)
    log = read_changelog(session, f"{run}/delivered", "dno STRING, ename STRING, records BIGINT")
    step = F.split("query_id", "-", 2)
    return log.groupBy(step[0].cast("int").alias("task_id"), step[1].alias("res_table"), "dno", "ename").agg(F.sum("records").alias("records"))


# Reference SQL (DuckDB) for the configured step lists.

DEPT_EVENT_COUNTS_SQL = "WITH " + EMPLOYEE_EVENTS_SQL + "\nSELECT dno, count(*) AS events FROM emp GROUP BY dno"
DEPT_MEMBER_COUNTS_SQL = (
    "WITH " + PARSED_MESSAGES_SQL + ",\nmembers AS (SELECT f[1] AS dno, f[2] AS ename FROM parsed_messages WHERE len(f) = 2)\n"
    "SELECT d.name AS dno, count(*) AS members FROM members m JOIN departments d ON d.id = " + WHOLE_NUMBER_SQL.format(c="m.dno") + "\nGROUP BY d.name"
)
# What tasks 3 and 4 deliver: clean records have one field per rule, each
# matching its rule's pattern in full.
CONFIGURED_BATCHES_SQL = "WITH " + PARSED_MESSAGES_SQL + r""",
rules AS (SELECT t.id AS task_id, c.topic_name, list(r.pattern ORDER BY r.position) AS patterns
  FROM task_specs t JOIN topic_conns c ON c.id = t.streaming_conf_id JOIN (SELECT DISTINCT * FROM column_rules) r ON r.id = t.streaming_col_id
  WHERE t.id IN (3, 4) GROUP BY ALL),
clean AS (SELECT task_id, f FROM parsed_messages m JOIN rules ON list_contains(string_split(topic_name, ','), m.topic)
  WHERE len(f) = len(patterns) AND len(list_filter(range(1, len(f) + 1), lambda i: NOT regexp_full_match(f[i], patterns[i]))) = 0),
named AS (SELECT d.name AS dno, f[2] AS ename FROM clean JOIN departments d ON d.id = """ + WHOLE_NUMBER_SQL.format(c="f[1]") + r""" WHERE task_id = 3)
SELECT 3 AS task_id, 'dept_member_rows' AS res_table, dno, ename, count(*) AS records FROM named GROUP BY ALL
UNION ALL SELECT 3, 'dept_member_counts', dno, NULL, count(*) FROM named GROUP BY ALL
UNION ALL SELECT 4, 'dept_event_counts', f[5], NULL, count(*) FROM clean WHERE task_id = 4 GROUP BY ALL"""

# Current totals of the tasks marked as running, with steps 1 and 2.
RUNNING_TASKS_SQL = "WITH " + PARSED_MESSAGES_SQL + r""",
rules AS (SELECT t.id AS task_id, c.topic_name, list(r.pattern ORDER BY r.position) AS patterns
  FROM task_specs t JOIN topic_conns c ON c.id = t.streaming_conf_id JOIN (SELECT DISTINCT * FROM column_rules) r ON r.id = t.streaming_col_id
  WHERE t.process_status = 1 GROUP BY ALL),
clean AS (SELECT task_id, f FROM parsed_messages m JOIN rules ON list_contains(string_split(topic_name, ','), m.topic)
  WHERE len(f) = len(patterns) AND len(list_filter(range(1, len(f) + 1), lambda i: NOT regexp_full_match(f[i], patterns[i]))) = 0)
SELECT task_id, f[5] AS group_key, """ + BUCKET_SQL.format(c="f[3]", w=300) + r""" AS bucket, sum(try_cast(f[4] AS DOUBLE)) AS total
FROM clean JOIN departments d ON d.id = """ + WHOLE_NUMBER_SQL.format(c="f[5]") + r""" WHERE task_id = 1 GROUP BY ALL
UNION ALL SELECT task_id, f[1], NULL, sum(try_cast(f[2] AS DOUBLE)) FROM clean WHERE task_id = 2 GROUP BY ALL"""
