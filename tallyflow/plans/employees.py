"""Employee-event statistics per department id text.

Employee events are the five-field records of the staff feed. These jobs
group by the department id text exactly as written (padded and unknown ids
are groups of their own).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.config import run_folder
from tallyflow.functions.numbers import to_double, whole_number
from tallyflow.functions.times import epoch_seconds, lateness_seconds, utc_date
from tallyflow.operators.latest import latest_per_key
from tallyflow.operators.sketches import distinct_estimate, quantiles
from tallyflow.plans.common import EMPLOYEE_EVENTS_SQL, EPOCH_SQL, WHOLE_NUMBER_SQL, employee_events, messages_batch, messages_stream
from tallyflow.streaming.merge import KeyedSnapshotTable
from tallyflow.streaming.runner import run_until_caught_up


def dept_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct employee numbers per department id text.

    Spark plans the distinct count as a grouping on (department, employee)
    first, so a hot department is still spread over many tasks.
    """
    ev = employee_events(messages_batch(spark, data_dir))
    return ev.groupBy("dno").agg(F.count_distinct("eno").alias("employees"))


def dept_distinct_employees_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct employees per department id text (HLL sketch)."""
    ev = employee_events(messages_batch(spark, data_dir))
    return distinct_estimate(ev, ["dno"], "eno", lg_k=lg_k, name="employees")


def salary_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile salary per department id
    text, over readable salaries."""
    ev = employee_events(messages_batch(spark, data_dir))
    return quantiles(ev, ["dno"], to_double("sal"), [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy)


def late_event_report(spark: SparkSession, data_dir: str, threshold_seconds: int = 300) -> DataFrame:
    """How late employee events reach the broker, per UTC event day.

    Lateness is broker time minus event time in whole seconds; records
    whose event time is unreadable are left out.
    """
    ev = employee_events(messages_batch(spark, data_dir), keep=["timestamp"])
    timed = ev.select("timestamp", epoch_seconds("hdate").alias("event_s")).where(F.col("event_s").isNotNull())
    late = timed.select(utc_date("event_s").alias("event_date"), lateness_seconds("timestamp", "event_s").alias("lateness"))
    return late.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lateness") > F.lit(int(threshold_seconds)), F.lit(1))).alias("late_rows"),
        F.max("lateness").alias("max_lateness_seconds"),
    )


def department_periods(events: DataFrame) -> DataFrame:
    """Periods that each employee spent in a department.

    Takes employee events with their position and broker time. Of an
    employee's records for the same event time the newest counts; records
    with an unreadable time or department are left out. Returns eno,
    department, valid_from and valid_to, which is NULL for the last period.

    One employee may own a large share of all events, so only the records of
    one employee and day are sorted together. Days are then joined up by a
    summary of one row each.
    """
    position = ["timestamp", "topic", "partition", "offset"]
    # as a generated row, the values are read once; a plain filter on them would be pushed down and read them again
    at = epoch_seconds("hdate")
    values = F.struct("eno", utc_date(at).alias("day"), at.alias("at"), whole_number("dno").alias("department"))
    read = events.select(*position, F.inline(F.array(values))).dropna(subset=["eno", "day", "at", "department"])
    moves = latest_per_key(read, ["eno", "day", "at"], position, columns=["department"])

    in_day = Window.partitionBy("eno", "day").orderBy("at")
    moves = moves.withColumn("before", F.lag("department").over(in_day))
    changes = moves.where(F.col("before").isNull() | (F.col("before") != F.col("department")))

    # the first record of a day starts a period only if the day before ended in another department
    days = changes.groupBy("eno", "day").agg(
        F.min_by("department", "at").alias("opens"),
        F.max_by("department", "at").alias("closes"),
        F.min("at").alias("first_at"),
        F.min(F.when(F.col("before").isNotNull(), F.col("at"))).alias("first_change"),
    )
    by_day = Window.partitionBy("eno").orderBy("day")
    goes_on = F.coalesce(F.lag("closes").over(by_day) == F.col("opens"), F.lit(False))
    days = days.withColumn("goes_on", goes_on).withColumn("starts", F.when(F.col("goes_on"), F.col("first_change")).otherwise(F.col("first_at")))
    later = Window.partitionBy("eno").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("eno", "day", "goes_on", F.last("starts", ignorenulls=True).over(later).alias("next_day_starts"))

    starts = changes.join(days, ["eno", "day"]).where(F.col("before").isNotNull() | ~F.col("goes_on"))
    ends = F.coalesce(F.lead("at").over(in_day), F.col("next_day_starts"))
    return starts.select("eno", "department", F.timestamp_seconds("at").alias("valid_from"), F.timestamp_seconds(ends).alias("valid_to"))


def employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's departments over time, from the whole event feed."""
    return department_periods(employee_events(messages_batch(spark, data_dir), keep=["timestamp", "topic", "partition", "offset"]))


def staffing_changes(events: DataFrame) -> DataFrame:
    """What each day changed in each department: employees, payroll, joiners and leavers.

    Takes employee events with their position and broker time. An employee
    stands where the day's last record puts them. Of a whole history, only
    one row per employee and day is sorted. Salaries are added as decimals,
    so that later days can subtract them without a rest; those of 10^18 and
    more, counted by ``large``, are added as doubles.
    """
    position = ["timestamp", "topic", "partition", "offset"]
    at, sal = epoch_seconds("hdate"), to_double("sal")
    # as a generated row, the values are read once
    values = F.struct("eno", utc_date(at).alias("day"), at.alias("at"), whole_number("dno").alias("department"), sal.alias("sal"))
    read = events.select(*position, F.inline(F.array(values))).dropna(subset=["eno", "day", "department", "sal"])
    finite = read.where(F.abs("sal") < float("inf"))
    ends = latest_per_key(finite, ["eno", "day"], ["at", *position], columns=["department", "sal"])
    days = Window.partitionBy("eno").orderBy("day")
    moves = ends.select("*", F.lag("department").over(days).alias("old"), F.lag("sal").over(days).alias("old_sal"))
    moved = (F.col("old").isNull() | (F.col("old") != F.col("department"))).cast("int")

    def entry(department: str, sal: str, sign: int, joiners: Column, leavers: Column) -> Column:
        large = F.abs(sal) >= 1e18
        return F.struct(
            F.col(department).alias("department"),
            F.lit(sign).alias("employees"),
            F.when(~large, F.col(sal) * sign).otherwise(0.0).cast("decimal(28,8)").alias("payroll"),
            F.when(large, F.lit(sign)).otherwise(0).alias("large"),
            F.when(large, F.col(sal) * sign).otherwise(0.0).alias("large_payroll"),
            joiners.alias("joiners"),
            leavers.alias("leavers"),
        )

    entries = F.array(entry("department", "sal", 1, moved, F.lit(0)), entry("old", "old_sal", -1, F.lit(0), moved))
    measures = ["employees", "payroll", "large", "large_payroll", "joiners", "leavers"]
    changes = moves.select("day", F.inline(entries)).where("department IS NOT NULL")
    return changes.groupBy("day", "department").agg(*[F.sum(m).alias(m) for m in measures])


def department_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, payroll, joiners and leavers of every department at each day's end.

    Lists the UTC days with readable events, and on each the departments
    with an employee, joiner or leaver. The history is read once, to find
    what each day changed; running totals then give the days' ends.
    """
    path = f"{run_folder(spark, 'department_daily_snapshot')}/changes"
    staffing_changes(employee_events(messages_batch(spark, data_dir), keep=["timestamp", "topic", "partition", "offset"])).write.parquet(path)
    changes = spark.read.parquet(path)
    listed = F.array(*[F.lit(r.day) for r in changes.select("day").distinct().orderBy("day").collect()]).cast("array<date>")
    days = Window.partitionBy("department").orderBy("day")
    upto = lambda measure: F.sum(measure).over(days)
    payroll = upto("payroll").cast("double") + F.when(upto("large") > 0, upto("large_payroll")).otherwise(0.0)
    ends = changes.select(
        "department", F.col("day").alias("changed"), "joiners", "leavers",
        upto("employees").alias("employees"), payroll.alias("payroll"), F.lead("day").over(days).alias("until"),
    )
    lasting = F.filter(listed, lambda day: (day >= F.col("changed")) & (F.col("until").isNull() | (day < F.col("until"))))
    that_day = lambda measure: F.when(F.col("day") == F.col("changed"), F.col(measure)).otherwise(0).alias(measure)
    return (
        ends.withColumn("day", F.explode(lasting))
        .select("day", "department", "employees", "payroll", that_day("joiners"), that_day("leavers"))
        .where("employees > 0 OR joiners > 0 OR leavers > 0")
    )


EMPLOYEE_STATE_SCHEMA = "eno STRING, ename STRING, hdate STRING, sal STRING, dno STRING, updated_at TIMESTAMP"


def employee_state_merge(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each employee's newest event into a table keyed by ``eno``.

    Every micro-batch is merged into the table: per employee the record of
    the greatest broker time, then topic, partition and offset wins, so an
    older record never replaces a newer one and a replayed batch changes
    nothing. The final table is the same for any batch split.
    """
    run = run_folder(spark, "employee_state_merge")
    table = KeyedSnapshotTable(
        f"{run}/table",
        keys=["eno"],
        order=["updated_at", "topic", "partition", "offset"],
        columns=["eno", "ename", "hdate", "sal", "dno", "updated_at", "topic", "partition", "offset"],
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = employee_events(batch, keep=["timestamp", "topic", "partition", "offset"]).withColumnRenamed("timestamp", "updated_at")
        table.merge(rows, batch_id)

    stream = messages_stream(spark, data_dir, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(merge), f"{run}/checkpoint")
    return table.read(spark).select("eno", "ename", "hdate", "sal", "dno", "updated_at")


# Reference SQL (DuckDB) for the employee statistics.
DEPT_DISTINCT_EMPLOYEES_SQL = "WITH " + EMPLOYEE_EVENTS_SQL + "\nSELECT dno, count(DISTINCT eno) AS employees FROM emp GROUP BY dno"
LATE_EVENT_REPORT_SQL = (
    "WITH " + EMPLOYEE_EVENTS_SQL + ",\n"
    "t AS (SELECT \"timestamp\" AS ts, " + EPOCH_SQL.format(c="hdate") + " AS es FROM emp),\n"
    "l AS (SELECT CAST(make_timestamp(es * 1000000) AS DATE) AS event_date,\n"
    "             CAST(trunc((epoch_us(ts) - es * 1000000) / 1000000.0) AS BIGINT) AS lateness FROM t WHERE es IS NOT NULL)\n"
    "SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE lateness > 300) AS late_rows, max(lateness) AS max_lateness_seconds\n"
    "FROM l GROUP BY 1"
)
EMPLOYEE_STATE_MERGE_SQL = (
    "WITH " + EMPLOYEE_EVENTS_SQL + "\n"
    "SELECT eno, ename, hdate, sal, dno, \"timestamp\" AS updated_at FROM (\n"
    "  SELECT *, row_number() OVER (PARTITION BY eno ORDER BY \"timestamp\" DESC, topic DESC, \"partition\" DESC, \"offset\" DESC) AS rn FROM emp)\n"
    "WHERE rn = 1"
)
EMPLOYEE_DEPARTMENT_HISTORY_SQL = (
    "WITH " + EMPLOYEE_EVENTS_SQL + ",\n"
    "r AS (SELECT *, " + EPOCH_SQL.format(c="hdate") + " AS secs, " + WHOLE_NUMBER_SQL.format(c="dno") + " AS department FROM emp),\n"
    "n AS (SELECT * FROM r WHERE secs IS NOT NULL AND department IS NOT NULL\n"
    "      QUALIFY row_number() OVER (PARTITION BY eno, secs ORDER BY \"timestamp\" DESC, topic DESC, \"partition\" DESC, \"offset\" DESC) = 1),\n"
    "s AS (SELECT * FROM n QUALIFY department IS DISTINCT FROM lag(department) OVER (PARTITION BY eno ORDER BY secs))\n"
    "SELECT eno, department, make_timestamp(secs * 1000000) AS valid_from,\n"
    "       make_timestamp(lead(secs) OVER (PARTITION BY eno ORDER BY secs) * 1000000) AS valid_to FROM s"
)
DEPARTMENT_DAILY_SNAPSHOT_SQL = (
    "WITH " + EMPLOYEE_EVENTS_SQL + ",\n"
    "r AS (SELECT *, " + EPOCH_SQL.format(c="hdate") + " AS secs, " + WHOLE_NUMBER_SQL.format(c="dno") + " AS department,\n"
    "             try_cast(trim(sal) AS DOUBLE) AS pay FROM emp),\n"
    """v AS (SELECT *, CAST(make_timestamp(secs * 1000000) AS DATE) AS day FROM r WHERE secs IS NOT NULL AND department IS NOT NULL AND isfinite(pay)),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM v)),
ends AS (SELECT d.day, v.eno, v.department, v.pay FROM days d JOIN v ON v.day <= d.day
         QUALIFY row_number() OVER (PARTITION BY d.day, v.eno ORDER BY secs DESC, "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1),
old AS (SELECT d.day, e.eno, e.department FROM days d JOIN ends e ON e.day = d.before),
stays AS (SELECT e.day, e.department, 1 AS employees, pay, CAST(o.eno IS NULL AS INT) AS joiners, 0 AS leavers
          FROM ends e LEFT JOIN old o ON o.day = e.day AND o.eno = e.eno AND o.department = e.department
          UNION ALL
          SELECT o.day, o.department, 0, 0, 0, 1 FROM old o LEFT JOIN ends e ON o.day = e.day AND o.eno = e.eno AND o.department = e.department WHERE e.eno IS NULL)
SELECT day, department, sum(employees) AS employees, sum(pay) AS payroll, sum(joiners) AS joiners, sum(leavers) AS leavers FROM stays GROUP BY ALL"""
)
