"""Text-file loads: the people folder and typed tab-separated tables.

A folder of text files arrives as a listing of lines (``path``,
``line_no``, ``value``), the form a line reader with file names produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.records import field_count, parse_prefix, prefix_label, split_every
from tallyflow.sinks.tables import load_file
from tallyflow.sources.files import lines_in_folder
from tallyflow.sources.tables import declare_delimited_table, load

PEOPLE = "people_lines"
PEOPLE_FOLDER = "people"
TSV = "tsv_lines"

# Columns of the typed tab-separated table, in file order.
TSV_COLUMNS_DDL = "id INT, sql DOUBLE, age INT, s1 STRING, s2 STRING, s3 STRING, s4 STRING"
TSV_FIELDS = 7


def text_lines_scan(spark: SparkSession, data_dir: str, recursive: bool = False) -> DataFrame:
    """Lines of the files directly in ``people/`` (or below it, if recursive),
    text kept exactly, empty and repeated lines included."""
    return lines_in_folder(load(spark, data_dir, PEOPLE), PEOPLE_FOLDER, recursive).select("path", "line_no", "value")


def people_short_lines(spark: SparkSession, data_dir: str, recursive: bool = True) -> DataFrame:
    """Lines with fewer than two fields, which would make the people load fail."""
    lines = lines_in_folder(load(spark, data_dir, PEOPLE), PEOPLE_FOLDER, recursive)
    return lines.where(field_count("value") < 2).select("path", "line_no", "value")


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows (in ``order_by`` order when given, for a repeatable
    result), printed and returned."""
    head = (df.orderBy(*order_by) if order_by else df).limit(int(n))
    head.show(int(n), truncate=False)
    return head


def people_text_load(spark: SparkSession, data_dir: str, view: str = "people", show: bool = True) -> DataFrame:
    """Name the first two fields of each people line and query them as a view.

    Reads the files directly in ``people/``. Extra fields are ignored; a line
    with fewer than two fields fails the job. ``label`` is ``Name: <name>``.
    """
    lines = lines_in_folder(load(spark, data_dir, PEOPLE), PEOPLE_FOLDER, recursive=False)
    people = parse_prefix(lines, ["name", "age"], text="value").withColumn("label", prefix_label("name", "Name: "))
    people.createOrReplaceTempView(view)
    result = spark.sql(f"SELECT name, age, label FROM {view}")
    if show:
        preview(result)
    return result


def load_text_table(spark: SparkSession, folder: str, table: str, location: str, columns_ddl: str = TSV_COLUMNS_DDL) -> DataFrame:
    """Declare a typed table over tab-separated text (``\\N`` as NULL), append
    the text files of ``folder`` to it and read the typed rows back."""
    declare_delimited_table(spark, table, columns_ddl, location)
    load_file(spark, folder, table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def tsv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-separated lines that would load with lost or NULLed values.

    The first problem applies: ``empty``, ``short`` (under 7 fields),
    ``long`` (over 7), then ``bad_id``, ``bad_sql``, ``bad_age`` for a
    number field that is neither empty, ``\\N`` nor a valid value of its
    type (32-bit integers, a double).
    """
    lines = load(spark, data_dir, TSV)
    f = split_every("value", "\t")

    def blank(c):
        return (c == "") | (c == "\\N")

    def bad_int(c):
        return ~blank(c) & (~c.rlike(r"^[+-]?[0-9]+$") | c.try_cast("int").isNull())

    def bad_double(c):
        return ~blank(c) & c.try_cast("double").isNull()

    n = F.size(f)
    problem = (
        F.when(F.col("value") == "", F.lit("empty"))
        .when(n < TSV_FIELDS, F.lit("short"))
        .when(n > TSV_FIELDS, F.lit("long"))
        .when(bad_int(F.get(f, 0)), F.lit("bad_id"))
        .when(bad_double(F.get(f, 1)), F.lit("bad_sql"))
        .when(bad_int(F.get(f, 2)), F.lit("bad_age"))
    )
    return lines.select("path", "line_no", problem.alias("problem")).where(F.col("problem").isNotNull())


# Reference SQL (DuckDB) for the line checks.
TEXT_LINES_SCAN_SQL = "SELECT path, line_no, value FROM people_lines WHERE regexp_full_match(path, 'people/[^/]+')"
PEOPLE_SHORT_LINES_SQL = """
SELECT path, line_no, value FROM people_lines
WHERE starts_with(path, 'people/') AND regexp_replace(value, ',+$', '') NOT LIKE '%,%'"""
TSV_BAD_LINES_SQL = r"""
WITH s AS (SELECT path, line_no, value, string_split(value, chr(9)) AS f FROM tsv_lines),
c AS (SELECT *, CASE WHEN value = '' THEN 'empty' WHEN len(f) < 7 THEN 'short' WHEN len(f) > 7 THEN 'long'
  WHEN f[1] NOT IN ('', '\N') AND try_cast(CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN f[1] END AS INTEGER) IS NULL THEN 'bad_id'
  WHEN f[2] NOT IN ('', '\N') AND try_cast(f[2] AS DOUBLE) IS NULL THEN 'bad_sql'
  WHEN f[3] NOT IN ('', '\N') AND try_cast(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN f[3] END AS INTEGER) IS NULL THEN 'bad_age'
  END AS problem FROM s)
SELECT path, line_no, problem FROM c WHERE problem IS NOT NULL"""
