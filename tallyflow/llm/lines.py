"""Removing lines that many documents share.

Lines are compared by key: the line without outer white space, in lower case
for A to Z. Only 64-bit hashes of the keys travel, never text. Each document
gets back a compressed bitmap of the lines it keeps: one 64-bit word per 64
lines, and only where a line goes.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import whole_text, written
from tallyflow.sources.tables import load

MIN_KEY_CHARS = 40
MIN_DOCUMENTS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: str = "text") -> Column:
    """The lines of a text, split at every newline; null or empty text is one empty line."""
    return F.split(whole_text(text), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Each document's line keys as hashes, in order; null for a key under ``min_chars``."""
    blanks = F.lit(" \t\n\x0b\f\r")
    key = lambda line: F.translate(F.btrim(line, blanks), UPPER, LOWER)
    hashes = F.transform(F.transform(text_lines(), key), lambda k: F.when(F.char_length(k) >= min_chars, F.xxhash64(k)))
    return docs.select("doc_id", hashes.alias("keys"))


def dropped_lines(spark: SparkSession, docs: DataFrame, min_chars: int = MIN_KEY_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines that go: doc_id and ``dropped``, a map from block to bits.

    A key found in ``min_documents`` documents or more keeps its lines only in
    the document with the largest doc_id. Bit ``n % 64`` of block ``n / 64``
    stands for line ``n``. Documents that keep every line have no row.

    A line may stand in a third of all documents, so its documents are never
    gathered: their number and the largest id are merged from partial sums,
    and the join that follows can split a common line over many tasks.
    """
    hashes = written(spark, line_hashes(docs, min_chars), "line-hashes")
    owners = hashes.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).filter("key IS NOT NULL").distinct()
    common = owners.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
    common = common.filter(F.col("documents") >= min_documents).select("key", "keeper")
    found = hashes.select("doc_id", F.posexplode("keys").alias("line", "key")).filter("key IS NOT NULL").join(common, "key")
    bit = F.expr("shiftleft(1L, line % 64)")
    blocks = found.filter(F.col("doc_id") != F.col("keeper")).groupBy("doc_id", F.expr("int(line div 64)").alias("block")).agg(F.bit_or(bit).alias("bits"))
    return blocks.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def without_common_lines(spark: SparkSession, docs: DataFrame, min_chars: int = MIN_KEY_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``kept_lines``, an array of the lines that stay.

    Null or empty text is one empty line, which stays. Rows with the same
    doc_id count as one document and should be equal.
    """
    dropped = dropped_lines(spark, docs, min_chars, min_documents).withColumnsRenamed({"doc_id": "_doc", "dropped": "_dropped"})
    joined = docs.join(dropped, F.col("doc_id") == F.col("_doc"), "left")
    stays = lambda line, n: F.getbit(F.coalesce(F.try_element_at("_dropped", F.floor(n / 64).cast("int")), F.lit(0)), n % 64) == 0
    kept = F.when(F.col("_dropped").isNull(), text_lines()).otherwise(F.filter(text_lines(), stays))
    return joined.withColumn("kept_lines", kept).drop("_doc", "_dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, how many go as common, and a digest of the rest."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    kept = without_common_lines(spark, docs)
    count = F.size(text_lines()).cast("long")
    return kept.select(
        "doc_id",
        count.alias("n_lines"),
        (count - F.size("kept_lines")).alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n").cast("binary"), 256).alias("kept_sha256"),
    )
