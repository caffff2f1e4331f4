"""Removing passages that appear earlier in the corpus.

Passages are compared as windows of 20 consecutive words. The windows are the
suffixes of the corpus cut off at that depth, and a window that occurs twice
is a deep internal node of their suffix tree. No task could hold the tree of
a corpus, so it is built in parts that share a prefix:

1. Every window has an anchor, the 8-word phrase in it with the least code.
   The window's prefix up to the end of its anchor, 8 to 20 words long,
   decides which subtree it belongs to. Equal windows have equal anchors.
2. Anchors that occur once in the corpus lead to leaves only. Their windows
   are first occurrences, and none of their words travel.
3. Neighbouring windows with the same anchor travel as one stretch of word
   codes. Equal stretches are merged to the earliest before the shuffle, so
   a passage in a third of all documents takes no more room than a rare one.
   Where an anchor is so common that its stretches might not fit in memory,
   the prefix grows to the whole window: its windows travel one by one, and
   equal ones are merged to the earliest.
4. Each task sorts the suffixes of some anchors. Neighbours with 20 words in
   common form the deep nodes, and the earliest suffix of each is the first
   occurrence.

Every document then keeps the words that no later occurrence covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import slices, whole_text, written
from tallyflow.llm.words import window_codes, word_codes
from tallyflow.sources.tables import load

WINDOW, PHRASE = 20, 8
OFFSETS = WINDOW - PHRASE + 1
# Stretches whose suffixes a task sorts at a time. Anchors with more are dealt by whole windows.
GROUP = 20_000
SLICE = 1_000_000


class Stretches:
    """Runs of neighbouring windows with the same anchor, for a text column.

    ``row`` is the text's place in the column; ``first`` and ``last`` are the
    starts of the run's outer windows and ``anchor`` is the start of its
    phrase, in words from the start of the text. ``key`` is the phrase's code.
    """

    def __init__(self, texts: pa.Array):
        self.codes, self.bounds = word_codes(texts)
        phrases, places = window_codes(self.codes, self.bounds, PHRASE)
        counts = np.maximum(np.diff(self.bounds) - WINDOW + 1, 0)
        row = np.repeat(np.arange(len(counts)), counts)
        start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        if not len(row):
            self.row = self.first = self.last = self.anchor = np.zeros(0, np.int64)
            self.key = np.zeros(0, np.uint64)
            return
        at = places[row] + start
        anchor = start + sliding_window_view(phrases, OFFSETS)[at].argmin(1)
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
        self.row, self.first, self.anchor = row[new], start[new], anchor[new]
        self.last = start[np.concatenate([new[1:] - 1, [len(start) - 1]])]
        self.key = phrases[places[self.row] + self.anchor]

    def unless(self, places: pa.Array) -> np.ndarray:
        """Which runs have an anchor that is not among each text's ``places``."""
        rows, values = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0)), places.flatten().to_numpy(zero_copy_only=False)
        return ~np.isin(self.row * (1 << 32) + self.anchor, rows.astype(np.int64) * (1 << 32) + values)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, SLICE):
        runs = Stretches(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs.key.view(np.int64)), batch.column(0).take(pa.array(runs.row)), pa.array(runs.anchor.astype(np.int32))], ["key", "doc", "at"]
        )


def _stretches(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches that may hold repeats; those of ``common`` anchors as single windows."""
    for batch in slices(batches, 1, SLICE):
        runs = Stretches(batch.column(1))
        shared = runs.unless(batch.column(2)) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)[runs.row]
        row, first, last, anchor, key = (x[shared] for x in (runs.row, runs.first, runs.last, runs.anchor, runs.key))
        single = np.isin(key, common)
        if single.any():
            counts = np.where(single, last - first + 1, 1)
            shift = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            row, first, last, anchor, key, single = (np.repeat(x, counts) for x in (row, first, last, anchor, key, single))
            first = first + shift
            last = np.where(single, first, last)
            windows, places = window_codes(runs.codes, runs.bounds, WINDOW)
            key = np.where(single, windows[places[row] + first], key)
        codes, start = runs.codes.astype(np.uint32), runs.bounds[row] + first
        words = [codes[a:b].tobytes() for a, b in zip(start, start + last - first + WINDOW)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key.view(np.int64)),
                pa.array((anchor - first).astype(np.int32)),
                pa.array(words, pa.binary()),
                batch.column(0).take(pa.array(row)),
                pa.array(first.astype(np.int32)),
            ],
            ["key", "lead", "words", "doc", "first"],
        )


def first_windows(keys: np.ndarray, leads: np.ndarray, words: list[bytes], docs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per stretch, the bits of the windows that occur nowhere earlier.

    Builds the lower part of the suffix tree of the stretches: suffixes are
    sorted by anchor, by the anchor's place and by their words. Neighbours
    whose common prefix has all 20 words are leaves of one internal node.
    """
    counts = np.array([len(w) for w in words]) // 4 - WINDOW + 1
    owner = np.repeat(np.arange(len(words)), counts)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.frombuffer(b"".join(words), np.uint32)
    begins = np.cumsum(counts + WINDOW - 1) - (counts + WINDOW - 1)
    suffixes = np.ascontiguousarray(sliding_window_view(text, WINDOW)[begins[owner] + shift]).view(f"V{4 * WINDOW}").ravel()
    _, node = np.unique(suffixes, return_inverse=True)
    start = firsts[owner] + shift
    order = np.lexsort((start, docs[owner], node, (leads[owner] - shift), keys[owner]))
    key, offset, sorted_node = keys[owner][order], (leads[owner] - shift)[order], node[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (offset[1:] != offset[:-1]) | (sorted_node[1:] != sorted_node[:-1])
    kept = order[fresh]
    return np.bincount(owner[kept], (1 << shift[kept]).astype(float), len(words)).astype(np.int32)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First occurrences among stretches that arrive in order of their anchors."""

    def solved(table: pa.Table) -> pa.RecordBatch:
        keys, leads, words, docs, firsts = (c.combine_chunks() for c in table.columns)
        bits = first_windows(keys.to_numpy(), leads.to_numpy(), words.to_pylist(), docs.to_numpy(), firsts.to_numpy())
        found = pa.RecordBatch.from_arrays([docs, firsts, pa.array(bits)], ["doc", "first", "bits"])
        return found.filter(pa.array(bits != 0))

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= GROUP:
            table = pa.Table.from_batches(waiting)
            keys = table.column(0).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield solved(table.slice(0, whole))
            waiting, size = table.slice(whole).to_batches(), table.num_rows - whole
    if size:
        yield solved(pa.Table.from_batches(waiting))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, SLICE):
        ids, texts, unique, fresh = batch.columns
        runs = Stretches(texts)
        removed = np.zeros(len(runs.codes) + 1, np.int64)
        shared = runs.unless(unique) & ids.is_valid().to_numpy(zero_copy_only=False)[runs.row]
        row, first, last = runs.row[shared], runs.first[shared], runs.last[shared]
        # mark the windows that are first occurrences
        rows = np.repeat(np.arange(len(fresh)), fresh.value_lengths().fill_null(0)).astype(np.int64)
        known = fresh.flatten()
        places, bits = runs.bounds[rows] + known.field("first").to_numpy(zero_copy_only=False), known.field("bits").to_numpy(zero_copy_only=False)
        earliest = np.zeros(len(runs.codes), bool)
        for shift in range(OFFSETS):
            earliest[places[(bits >> shift & 1 == 1) & (places + shift < runs.bounds[rows + 1])] + shift] = True
        for shift in range(OFFSETS):
            begin = (runs.bounds[row] + first + shift)[first + shift <= last]
            begin = begin[~earliest[begin]]
            np.add.at(removed, begin, 1)
            np.add.at(removed, begin + WINDOW, -1)
        gone = np.cumsum(removed[:-1]) > 0
        kept, n_removed = [], []
        for i, text in enumerate(texts.to_pylist()):
            own = gone[runs.bounds[i] : runs.bounds[i + 1]]
            words = text.encode("utf-8", "surrogatepass").split()
            kept.append(b" ".join([w for w, g in zip(words, own.tolist()) if not g] if own.any() else words))
            n_removed.append(int(own.sum()))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(np.diff(runs.bounds)), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document's words without those under a window that starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one. Windows are judged on the input. Returns doc_id, n_words, n_removed
    and ``kept``, the words that stay joined by one space. Null, empty and
    shorter texts lose nothing; neither do rows without a doc_id. Rows with
    the same doc_id should be equal and count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    anchors = texts.filter("doc_id IS NOT NULL").mapInArrow(_anchors, "key long, doc long, at int")
    counted = anchors.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"), F.min("at").alias("at")).filter((F.col("n") == 1) | (F.col("n") > GROUP))
    # anchors that occur once by document, and the few very common ones in a row without a document
    once = F.col("n") == 1
    lists = F.collect_list(F.when(once, F.col("at"))).alias("unique"), F.collect_list(F.when(~once, F.col("key"))).alias("common")
    marked = written(spark, counted.groupBy(F.when(once, F.col("doc")).alias("doc")).agg(*lists), "repeats-anchors")
    common = np.array([key for row in marked.filter("doc IS NULL").select("common").collect() for key in row.common], np.int64).view(np.uint64)
    unique = marked.filter("doc IS NOT NULL").select("doc", "unique")

    # the stretches and the result read one shuffle of the texts, so neither may filter it
    known = texts.join(unique, F.col("doc_id") == F.col("doc"), "left").drop("doc")
    stretches = known.mapInArrow(lambda batches: _stretches(batches, common), "key long, lead int, words binary, doc long, first int")
    earliest = stretches.groupBy("key", "lead", "words").agg(F.min(F.struct("doc", "first")).alias("at"))
    dealt = earliest.select("key", "lead", "words", "at.doc", "at.first").repartition("key").sortWithinPartitions("key")
    fresh = dealt.mapInArrow(_subtrees, "doc long, first int, bits int").groupBy("doc").agg(F.collect_list(F.struct("first", "bits")).alias("fresh"))
    judged = known.join(fresh, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "unique", "fresh")
    return judged.mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, how many go as repeats, and a digest of the rest."""
    kept = without_repeats(spark, load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
