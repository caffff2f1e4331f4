"""File inputs: folders of text lines, and Parquet files as a stream."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per line of the text files in ``path`` (``file``, ``value``).

    With ``recursive`` the files of nested folders are read too; otherwise
    only files directly in ``path``.
    """
    df = spark.read.option("recursiveFileLookup", str(bool(recursive)).lower()).text(path)
    return df.select(F.input_file_name().alias("file"), "value")


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1, recursive: bool = False) -> DataFrame:
    """New text files in ``folder`` as a stream of lines, a bounded number of
    files per trigger. The checkpoint records processed files, so a restart
    reads no file twice."""
    reader = spark.readStream.option("recursiveFileLookup", str(bool(recursive)).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.text(folder)


def listed_files(spark: SparkSession, path: str) -> frozenset[tuple[str, int, int]]:
    """Path, change time and length of each file at or below ``path``; none if it doesn't exist."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = set()
    try:
        files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
        while files.hasNext():
            file = files.next()
            found.add((file.getPath().toString(), file.getModificationTime(), file.getLen()))
    except Py4JJavaError as error:
        # also if a folder goes while it is listed
        if "FileNotFoundException" not in str(error.java_exception):
            raise
    return frozenset(found)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    file.getFileSystem(spark._jsc.hadoopConfiguration()).create(file).close()


def _split_file_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for a folder or a single data file."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


# A backlog is taken in so much at a time, unless a job sets a number of files.
BYTES_PER_TRIGGER = 16 * 2**30


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files as a stream. ``path`` is a folder of files or one file.

    A batch takes ``max_files_per_trigger`` files at most or, without that,
    files of about 16 GB.
    """
    folder, name = _split_file_path(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.parquet(folder)


def _relative(path: Column, folder: str) -> Column:
    prefix = folder.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def lines_in_folder(lines: DataFrame, folder: str, recursive: bool = False, path_col: str = "path") -> DataFrame:
    """Lines of a listing (``path``, ...) whose file lies in ``folder``.

    Without ``recursive`` only files directly in the folder count; with it,
    files anywhere below it.
    """
    rel = _relative(F.col(path_col), folder)
    cond = rel.isNotNull() & (F.length(rel) > 0)
    if not recursive:
        cond = cond & ~rel.contains("/")
    return lines.where(cond)
