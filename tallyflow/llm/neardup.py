"""Groups of near-duplicate texts, found by DartMinHash signatures.

A text is a set of shingles (five consecutive words), all of weight 1 however
often the text repeats them. Each shingle throws darts at the area under its
weight: a dart has a rank and one of the signature's coordinates, both fixed
by hashing, and each coordinate keeps its earliest dart. Two texts agree in a
coordinate with a probability equal to their Jaccard similarity. A large text fills its signature with the
first darts of its shingles, so the cost is in proportion to the text and
does not grow with the length of the signature.

Signatures are cut into bands. Texts that share a band meet in one bucket,
are compared there by their whole signatures and linked if they are similar;
connected links form the groups.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import slices, whole_text, written
from tallyflow.llm.words import scramble, window_codes, word_codes
from tallyflow.sources.tables import load

SHINGLE = 5
SIMILARITY = 0.8
COORDINATES, BAND = 250, 5
# Only the first coordinates make bands: 25 of them meet all but 1 in 20,000 pairs at 0.8.
BANDS = 25
# Sketches estimate a similarity to within this margin (four standard errors).
MARGIN = 0.1
# Sketches and texts of one bucket that a task holds in memory; more go to temporary files.
BUCKET_BYTES = 50_000_000
# Sketches compared with another in one step.
COMPARED = 100_000
# Probabilities that a unit of area gets more than 0, 1, 2 ... darts.
_MORE = 1 - np.exp(-1) * np.cumsum(1 / np.cumprod(np.concatenate([[1.0], np.arange(1, 16)])))


def shingles(codes: np.ndarray, bounds: np.ndarray, weighted: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of every shingle of each text.

    A shingle counts once, or if ``weighted`` as often as the text repeats
    it: the n-th occurrence is an element of its own, which is what weight n
    means. A text of fewer than five words is one shingle.
    """
    windows, firsts = window_codes(codes, bounds, SHINGLE)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    lengths = np.diff(bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE))
    whole = [np.bitwise_xor.reduce(scramble(codes[a : a + n] + np.arange(n, dtype=np.uint64))) for a, n in zip(bounds[short], lengths[short])]
    row, windows = np.concatenate([row, short]), np.concatenate([windows, scramble(np.array(whole, np.uint64))])
    order = np.lexsort((windows, row))
    row, windows = row[order], windows[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (windows[1:] != windows[:-1])
    if not weighted:
        return row[new], windows[new]
    place = np.arange(len(row))
    return row, scramble(windows, 7) + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)


def signatures(row: np.ndarray, elements: np.ndarray, count: int) -> np.ndarray:
    """DartMinHash signatures of ``count`` texts, as rows of 64-bit codes.

    Darts come in slabs of rank, one unit high at first and then twice as
    high each time, until every coordinate of every text has a dart. Texts
    without elements keep an empty signature.
    """
    best = np.full(count * COORDINATES, 2**64 - 1, np.uint64)
    low, high = 0, 1
    while len(row):
        for rank in range(low, high):
            cell = scramble(elements, rank + 11)
            darts = (cell >> np.uint64(11)).astype(np.float64) * 2.0**-53
            number = np.searchsorted(-_MORE, -darts, side="left")
            owner = np.repeat(np.arange(len(row)), number)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
            dart = scramble(cell[owner] + nth.astype(np.uint64), 5)
            # the rank in front, so that the least value is the earliest dart
            value = np.uint64(min(rank, 2**12 - 1)) << np.uint64(52) | dart >> np.uint64(12)
            place = row[owner] * COORDINATES + (scramble(dart, 3) % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(best, place, value)
        missing = (best.reshape(count, COORDINATES) == 2**64 - 1).any(1)
        row, elements = row[missing[row]], elements[missing[row]]
        low, high = high, high * 2
    return best.reshape(count, COORDINATES)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, 1_000_000):
        codes, bounds = word_codes(batch.column(1))
        row, elements = shingles(codes, bounds)
        signed = signatures(row, elements, batch.num_rows)
        bands = scramble(signed[:, : BANDS * BAND].reshape(-1, BANDS, BAND) + np.arange(BAND, dtype=np.uint64))
        bands = scramble(np.bitwise_xor.reduce(bands, 2) + np.arange(BANDS, dtype=np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(scramble(codes + np.arange(len(codes), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)), dtype=np.uint64)])
        copy = scramble(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
        sketch = (scramble(signed) & np.uint64(255)).astype(np.uint8)
        empty = np.diff(bounds) == 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(copy.view(np.int64)),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.where(empty, 0, BANDS))]).astype(np.int32), bands[~empty].ravel().view(np.int64)),
                pa.array([s.tobytes() for s in sketch], pa.binary()),
            ],
            ["doc_id", "copy", "bands", "sketch"],
        )


class Pile:
    """Arrays put end to end. From the second one on they lie in a temporary file."""

    def __init__(self) -> None:
        self.first: np.ndarray | None = None
        self.file: IO[bytes] | None = None

    def add(self, values: np.ndarray) -> None:
        if self.first is None:
            self.first = values
            return
        if self.file is None:
            self.file = tempfile.TemporaryFile()
            self.file.write(self.first.tobytes())
        self.file.write(values.tobytes())

    def whole(self) -> np.ndarray:
        if self.file is None:
            return self.first
        self.file.flush()
        return np.memmap(self.file, self.first.dtype, "r")


def similar_groups(sketches: np.ndarray, sets: tuple[np.ndarray, np.ndarray] | None = None, similarity: float = SIMILARITY) -> np.ndarray:
    """For each member of a bucket, the first member of its group there.

    Walks through links from one member at a time and compares it with those
    that no group has yet, so a bucket of like texts takes one comparison each.
    Without ``sets``, all pairs count that may be similar by their sketches.
    With them, the shingles of all members and where each member's begin,
    sketches settle only the clear cases; the shingles decide the others.
    """
    # coordinates agree by chance in one of 256 cases, as sketches hold a byte of each
    agreeing = lambda jaccard: (jaccard + (1 - jaccard) / 256) * sketches.shape[1]
    low, sure = agreeing(similarity - MARGIN), agreeing(similarity + MARGIN)

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        matches = np.concatenate([(sketches[others[i : i + COMPARED]] == sketches[one]).sum(1) for i in range(0, len(others), COMPARED)])
        near = matches >= low
        if sets is not None:
            elements, bounds = sets
            own = elements[bounds[one] : bounds[one + 1]]
            for i in np.flatnonzero(near & (matches < sure)):
                other = elements[bounds[others[i]] : bounds[others[i] + 1]]
                both = len(np.intersect1d(own, other, assume_unique=True))
                near[i] = both >= similarity * (len(own) + len(other) - both)
        return near

    leader = np.full(len(sketches), -1)
    free = np.arange(len(sketches))
    while len(free):
        head, free = free[0], free[1:]
        leader[head] = head
        reached = [head]
        while reached and len(free):
            near = similar(reached.pop(), free)
            leader[free[near]] = head
            reached.extend(free[near])
            free = free[~near]
    return leader


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each member of a bucket to the first of its group there.

    Rows are bucket, document, sketch and maybe text, in order of buckets.
    All members of a bucket are compared, however many they are: a text may
    be similar to any of them without being similar to the first.
    """

    def parts(bucket: Iterator[tuple]) -> Iterator[list[tuple]]:
        members, size = [], 0
        for _, *member in bucket:
            members.append(tuple(member))
            size += sum(map(len, member[1:]))
            if size >= BUCKET_BYTES:
                yield members
                members, size = [], 0
        if members:
            yield members

    def linked(bucket: Iterator[tuple]) -> list[tuple[int, int]]:
        ids, sketches, elements, lengths = Pile(), Pile(), Pile(), [np.zeros(1, np.int64)]
        for members in parts(bucket):
            docs, signed, *texts = zip(*members)
            ids.add(np.array(docs, np.int64))
            sketches.add(np.frombuffer(b"".join(signed), np.uint8))
            if texts:
                row, codes = shingles(*word_codes(pa.array(texts[0], pa.large_string())))
                elements.add(codes)
                lengths.append(np.bincount(row, minlength=len(docs)))
        docs = ids.whole()
        sets = (elements.whole(), np.cumsum(np.concatenate(lengths))) if len(lengths) > 1 else None
        leader = similar_groups(sketches.whole().reshape(len(docs), -1), sets)
        others = np.flatnonzero(leader != np.arange(len(leader)))
        return list(zip(docs[others].tolist(), docs[leader[others]].tolist()))

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple[int, int]] = []
    for _, bucket in groupby(rows, itemgetter(0)):
        out += linked(bucket)
        if len(out) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["a", "b"])
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["a", "b"])


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Each linked id with the least id that links lead to: id and ``group``.

    Every round points all neighbours of an id at the least among them, from
    both sides in turn, which shortens paths by more than half. Links are
    merged as sums, so an id with very many links stays spread out.
    """
    links = written(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "neardup-links")
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.least("a", "m").alias("m"))
        # larger neighbours of an id move to its least neighbour
        moved = links.join(least, F.col("b") == F.col("id")).select("a", F.col("m").alias("b"))
        moved = moved.union(least.filter("id <> m").select(F.col("id"), F.col("m"))).distinct()
        lowest = moved.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "id")
        # then its smaller neighbours do
        stars = moved.join(lowest, F.col("a") == F.col("id")).select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        stars = written(spark, stars.distinct(), "neardup-links")
        if stars.exceptAll(links).isEmpty() and links.exceptAll(stars).isEmpty():
            return stars.select(F.col("a").alias("id"), F.col("b").alias("group"))
        links = stars


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of every document: doc_id and class_id.

    ``class_id`` is the least doc_id in the group and the document's own id
    if it has no near-duplicate. Texts with the same words in the same order
    are copies; so are all texts without words. Copies count once in the
    search and get the same class. Rows without a doc_id are left out.

    Buckets link texts that may be similar by their sketches. What hangs
    together by such links is compared once more, with the texts at hand.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).filter("doc_id IS NOT NULL")
    signed = written(spark, texts.mapInArrow(_signed, "doc_id long, copy long, bands array<long>, sketch binary"), "neardup-signatures")
    firsts = signed.groupBy("copy").agg(F.min("doc_id").alias("first"))
    singles = signed.join(firsts.select("first"), F.col("doc_id") == F.col("first"), "left_semi").dropDuplicates(["doc_id"])
    entries = singles.select("doc_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    sketches = singles.select("doc_id", "sketch")
    buckets = entries.join(shared, "band", "left_semi").join(sketches, "doc_id").select("band", "doc_id", "sketch")
    maybe = connected(spark, buckets.repartition("band").sortWithinPartitions("band", "doc_id").mapInArrow(_links, "a long, b long"))
    groups = maybe.union(maybe.select("group", "group").distinct())
    members = groups.join(sketches, F.col("id") == F.col("doc_id")).drop("doc_id").join(texts, F.col("id") == F.col("doc_id"))
    members = members.select("group", "doc_id", "sketch", "text").dropDuplicates(["group", "doc_id"]).repartition("group").sortWithinPartitions("group", "doc_id")
    found = connected(spark, members.mapInArrow(_links, "a long, b long"))
    classes = firsts.join(found, F.col("first") == F.col("id"), "left").select("copy", F.coalesce("group", "first").alias("class_id"))
    return signed.select("doc_id", "copy").join(classes, "copy").select("doc_id", "class_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark, load(spark, data_dir, "documents"))
