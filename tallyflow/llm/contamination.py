"""Finding benchmark items inside documents by a prefix-filtered join.

An item is cut into windows of ten words; a shorter item is one window. A
document contains a window only if it contains all of the window's shingles
(up to five words each), so it is enough to look for the rarest one:

1. Count how often each shingle of the benchmark occurs in the corpus. A
   window with a shingle that never occurs is done with.
2. Join the documents with the rarest shingle of each remaining window. Its
   place must leave room for the words before and after it.
3. Compare the document's words there with the whole window.

A bit table of bounded size keeps words that can't matter out of the join.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import whole_text, written
from tallyflow.llm.lines import LOWER, UPPER
from tallyflow.operators.joins import broadcast_if_small
from tallyflow.sources.tables import load

WINDOW, SHINGLE = 10, 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bits of the filter for each shingle of the benchmark, and in all (16 MB at most).
BITS_EACH, MOST_BITS = 256, 1 << 27


def lower_words(text: str = "text") -> Column:
    """The words of a text (digits, letters and all that is not ASCII), A to Z in lower case."""
    whole = whole_text(text)
    # the faster function changes other letters too
    lower = F.when(F.octet_length(whole) == F.char_length(whole), F.lower(whole)).otherwise(F.translate(whole, UPPER, LOWER))
    return F.array_remove(F.split(lower, SEPARATORS, -1), "")


def shingle_code(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(words, start + i) for i in range(length)))


def bit_table(codes: DataFrame, bits: int) -> Column:
    """An array of ``bits`` bits (a power of two), set at each code modulo ``bits``."""
    own = codes.select(F.expr(f"shiftright(code & {bits - 1}L, 6)").alias("block"), F.expr("shiftleft(1L, int(code & 63L))").alias("bits"))
    blocks = codes.sparkSession.range(bits // 64).select(F.col("id").alias("block"), F.lit(0).cast("long").alias("bits")).union(own)
    merged = blocks.groupBy("block").agg(F.bit_or("bits").alias("bits"))
    return merged.agg(F.transform(F.sort_array(F.collect_list(F.struct("block", "bits"))), lambda x: x.bits)).scalar()


def shingle_places(docs: DataFrame, codes: DataFrame, lengths: list[int]) -> DataFrame:
    """Where documents hold the shingles with these codes: doc_id, place, code, before and around.

    ``around`` has enough words on both sides for any window with the
    shingle; ``before`` of them come before it. A few other shingles slip
    through. One more row per document, without a code, has its number of
    words as the place.
    """
    bits = min(MOST_BITS, max(64, 1 << (BITS_EACH * codes.count()).bit_length()))
    table = bit_table(codes, bits)
    held = lambda code: F.getbit(F.get(table, F.shiftright(code.bitwiseAND(F.lit(bits - 1)), 6).cast("int")), code.bitwiseAND(F.lit(63)).cast("int")) == 1
    # "outer" only keeps Spark from splitting the text twice, to see whether it has words
    places = docs.select("doc_id", F.array_append(lower_words(), F.lit(None).cast("string")).alias("words"))
    places = places.select("doc_id", "words", F.posexplode_outer("words").alias("place", "word"))
    shingles = [shingle_code(F.col("words"), F.col("place"), n) for n in lengths]
    end = F.col("word").isNull()
    before = F.least(F.col("place"), F.lit(WINDOW - 1))
    return places.filter(reduce(lambda a, b: a | b, map(held, shingles), end)).select(
        "doc_id",
        "place",
        F.explode_outer(F.when(~end, F.array(*shingles))).alias("code"),
        before.alias("before"),
        F.when(~end, F.slice("words", F.col("place") - before + 1, 2 * WINDOW - 1)).alias("around"),
    )


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The windows of all items: item_id, words, and ``window``, the words joined by a space."""
    words = items.select("item_id", lower_words().alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, size))).alias("words"))
    return windows.select("item_id", "words", F.array_join("words", " ").alias("window"))


def window_shingles(windows: DataFrame) -> DataFrame:
    """All shingles of distinct windows: window, its n_words, and each shingle's offset, length and code."""
    size = F.size("words")
    length = F.least(size, F.lit(SHINGLE))
    # only windows under five words have shorter shingles
    code = reduce(lambda other, n: F.when(length == n, shingle_code(F.col("words"), F.col("offset"), n)).otherwise(other), range(1, SHINGLE + 1), F.lit(None))
    offsets = windows.select("window", "words", F.explode(F.sequence(F.lit(0), size - length)).alias("offset"))
    return offsets.select("window", size.alias("n_words"), "offset", length.alias("length"), code.alias("code"))


def occurrences(places: DataFrame, shingles: DataFrame) -> DataFrame:
    """Where documents hold whole windows: doc_id, start, length and window. Starts count words from 0.

    Only the rarest shingle of each window, by its number of places in the
    corpus, is joined with the documents.
    """
    counts = places.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "code", "n_words")).alias("rarest")
    prefixes = shingles.join(counts, "code", "left").groupBy("window").agg(rarest).filter("rarest.n > 0").select("window", "rarest.*")
    joined = places.join(broadcast_if_small(prefixes), "code")
    first = F.col("before") - F.col("offset")
    fits = (first >= 0) & (first + F.col("n_words") <= F.array_size("around"))
    same = F.array_join(F.slice("around", F.greatest(first, F.lit(0)) + 1, F.col("n_words")), " ") == F.col("window")
    return joined.filter(fits & same).select("doc_id", (F.col("place") - F.col("offset")).alias("start"), F.col("n_words").alias("length"), "window")


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document stands in benchmark items.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a window of
    ten item words, or of a whole shorter item) and ``item_ids``, the sorted
    ids, as strings, of the items it holds windows of. Null and empty texts
    have no words; items without words or without an id are never named. Rows with
    the same doc_id should be equal and count as one document.
    """
    windows = written(spark, item_windows(items), "benchmark-windows")
    shingles = written(spark, window_shingles(windows.select("words", "window").distinct()), "benchmark-shingles")
    lengths = [row.length for row in shingles.select("length").distinct().orderBy("length").collect()]
    places = written(spark, shingle_places(docs, shingles.select("code"), lengths), "benchmark-places")
    found = written(spark, occurrences(places.filter("code IS NOT NULL"), shingles), "benchmark-found")
    # words as bits of blocks of 64, so that overlapping windows count once
    blocks = found.select(
        "doc_id",
        F.explode(
            F.array(
                F.struct(F.expr("start div 64").alias("block"), F.expr("shiftleft(shiftleft(1L, length) - 1, start % 64)").alias("bits")),
                F.struct(F.expr("start div 64 + 1").alias("block"), F.expr("IF(start % 64 + length > 64, shiftrightunsigned(shiftleft(1L, length) - 1, 64 - start % 64), 0L)").alias("bits")),
            )
        ).alias("part"),
    )
    hits = blocks.groupBy("doc_id", "part.block").agg(F.bit_or("part.bits").alias("bits")).groupBy("doc_id").agg(F.sum(F.bit_count("bits")).alias("n_hit"))
    owners = windows.select("window", F.col("item_id").cast("string").alias("item_id")).distinct()
    held = found.select("doc_id", "window").distinct().join(owners, "window").groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    known = hits.join(held.withColumnRenamed("doc_id", "_held"), F.col("doc_id").eqNullSafe(F.col("_held")), "left").select(F.col("doc_id").alias("_doc"), "n_hit", "item_ids")
    counted = places.filter("code IS NULL").select("doc_id", F.col("place").cast("long").alias("n_words"))
    joined = counted.join(known, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside passages of the benchmark, and a digest of the items they are from."""
    found = contamination(spark, load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
