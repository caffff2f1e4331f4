"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.config import run_folder

# The white space that separates words: space, tab, \n, \v, \f and \r.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then start from files that outlive a lost executor, and the
    rows are computed once however often they are read.
    """
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: str = "text") -> Column:
    """The text column with null read as empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of text.

    A single longer text makes a piece of its own; no text is split.
    """
    for batch in batches:
        start = size = 0
        for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if row > start and size + (length or 0) > max_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        if batch.num_rows > start:
            yield batch.slice(start)
