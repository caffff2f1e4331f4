"""Spelling variants: rare words that are one edit away from a common one.

One edit leaves one half of a word as it is. So the vocabulary is sorted
twice, by the words and by the words read backwards, and dealt to tasks by
the half that both words of a pair share. Within a task the sorted list is
scanned for all its words at once:

* Words that begin alike lie next to each other. The row of the edit matrix
  for what they have in common is computed once for the whole range.
* Rows are banded: with one edit, only three cells of each can matter.
* A range whose beginning already takes more than one edit is skipped.

Only links between a word and its near words leave a task, and Spark merges
them into a count and the commonest one before they are shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import slices, whole_text, written

MIN_LETTERS, MIN_COUNT = 7, 2
# A form is at least so many times as common as its variant.
TIMES = 10
# Ranges of so few words are compared outright.
FEW = 4
# List entries that a task takes up together, and words looked up at a time.
GATHERED, LOOKED_UP = 100_000, 10_000


def vocabulary(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of the whole texts and how often they occur: word and n.

    A word is a run of letters (A to Z and U+00C0 to U+00FF) with A to Z in
    lower case. Shorter and rarer words are left out. Null texts have none.
    """
    pattern = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, 16_000_000):
            # bytes have lower case for A to Z only
            found = Counter(word for text in batch.column(0).cast(pa.binary()).to_pylist() for word in pattern.findall(text.lower().decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.select(whole_text().alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def common_tails(short: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many letters two words share at the end, or -1 if they aren't one edit apart.

    Words are rows of code points. ``other`` has one column more, which is 0
    where both words have the same length.
    """
    size = short.shape[1]
    longer = other[:, size] != 0
    alike = lambda same: np.where(same.all(1), size, same.argmin(1))
    head = alike(short == other[:, :size])
    tail = alike((short == np.where(longer[:, None], other[:, 1:], other[:, :size]))[:, ::-1])
    return np.where(np.where(longer, head + tail >= size, head + tail == size - 1), tail, -1)


def near_pairs(letters: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of words one edit apart in a sorted list: places of both, and their common tail.

    Each row holds a word's code points. The last column is 0 for the shorter
    words; the first word of a pair is always one of them. Only words that
    share their first ``shared`` letters are compared.
    """
    count, size = len(letters), letters.shape[1] - 1
    same = letters[1:] == letters[:-1]
    alike = np.concatenate([[-1], np.where(same.all(1), size + 1, same.argmin(1))])
    bounds = lambda depth: np.append(np.flatnonzero(alike < depth), count)

    def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All numbers of each range, and which range they are from."""
        times = last - first
        owner = np.repeat(np.arange(len(times)), times)
        return owner, first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times)

    pairs = []

    def compare(words: np.ndarray, ranges: np.ndarray, starts: np.ndarray) -> None:
        owner, other = spread(starts[ranges], starts[ranges + 1])
        for i in range(0, len(owner), step := max(1, 4_000_000 // (size + 1))):
            one, two = words[owner[i : i + step]], other[i : i + step]
            tails = common_tails(letters[one, :size], letters[two])
            near = tails >= 0
            pairs.append((one[near], two[near], tails[near]))

    shorter = np.flatnonzero(letters[:, size] == 0)
    for i in range(0, len(shorter), LOOKED_UP):
        word, starts = shorter[i : i + LOOKED_UP], bounds(shared)
        place = np.searchsorted(starts, word, "right") - 1
        # edits between the beginning of the range and that of the word, one letter shorter, equally long and one longer
        rows = np.tile(np.array([[1], [0], [1]], np.uint8), len(word))
        for depth in range(shared, size):
            few = starts[place + 1] - starts[place] <= FEW
            compare(word[few], place[few], starts)
            word, place, rows = word[~few], place[~few], rows[:, ~few]
            if not len(word):
                break
            finer = bounds(depth + 1)
            inner = np.searchsorted(finer, starts)
            owner, place = spread(inner[place], inner[place + 1])
            word, starts = word[owner], finer
            less, equal, more = rows[:, owner]
            letter = letters[starts[place], depth]
            differs = lambda at: letters[word, at] != letter
            less = np.minimum(less + differs(depth - 1), equal + 1) if depth else equal + 1
            equal = np.minimum(np.minimum(equal + differs(depth), more + 1), less + 1)
            more = np.minimum(more + differs(depth + 1), equal + 1)
            rows = np.stack([less, equal, more]).astype(np.uint8)
            alive = rows.min(0) <= 1
            word, place, rows = word[alive], place[alive], rows[:, alive]
        compare(word, place, starts)
    return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 3


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between near words. Rows are size, backwards, half, seen and n, in that order."""

    def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        lists = table.column("size").to_numpy() * 2 + table.column("backwards").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(lists)) + 1), len(lists)]
        for start, end in zip(cuts, cuts[1:]):
            size, backwards = divmod(int(lists[start]), 2)
            part = table.slice(start, end - start)
            seen, n = part.column("seen").combine_chunks(), part.column("n").combine_chunks()
            letters = np.array(seen.to_pylist(), f"U{size + 1}").view(np.uint32).reshape(len(seen), size + 1)
            one, two, tails = near_pairs(letters, size - size // 2 if backwards else size // 2)
            if backwards:
                # the others share their first half and are found there
                own = tails < size // 2
                one, two, seen = one[own], two[own], pc.utf8_reverse(seen)
            longer = letters[two, size] != 0
            word, near = pa.array(np.concatenate([one, two[longer]])), pa.array(np.concatenate([two, one[longer]]))
            yield pa.RecordBatch.from_arrays([seen.take(word), seen.take(near), n.take(near)], ["word", "near", "near_n"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= GATHERED:
            table = pa.Table.from_batches(waiting).combine_chunks()
            keys = table.select(["size", "backwards", "half"])
            last = keys.slice(len(keys) - 1).to_pylist()[0]
            own = pc.and_(pc.and_(pc.equal(keys["size"], last["size"]), pc.equal(keys["backwards"], last["backwards"])), pc.equal(keys["half"], last["half"]))
            whole = len(keys) - pc.sum(own).as_py()
            if whole:
                yield from linked(table.slice(0, whole))
            waiting = table.slice(whole).to_batches()
    if waiting:
        yield from linked(pa.Table.from_batches(waiting))


def sorted_lists(words: DataFrame) -> DataFrame:
    """The vocabulary from both ends, dealt by the half that near words share and sorted.

    A word of n letters is listed with those of n + 1 letters and with those
    of n - 1.
    """
    length = F.char_length("word")
    sides = [(s, b) for s in (length, length - 1) for b in (False, True)]
    seen = lambda backwards: F.reverse("word") if backwards else F.col("word")
    entries = words.select("n", F.explode(F.array(*(F.struct(s.alias("size"), F.lit(int(b)).alias("backwards"), seen(b).alias("seen")) for s, b in sides))).alias("e"))
    entries = entries.select("e.size", "e.backwards", F.expr("left(e.seen, IF(e.backwards = 1, e.size - e.size div 2, e.size div 2))").alias("half"), "e.seen", "n").filter("size > 0")
    return entries.repartition("size", "backwards", "half").sortWithinPartitions("size", "backwards", "seen")


def near_words(words: DataFrame) -> DataFrame:
    """For words with near words: word, n_near, form and form_n.

    ``form`` is the commonest near word, the first in code-point order if
    several are equally common.
    """
    links = sorted_lists(words).mapInArrow(_links, "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    return links.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.n")).alias("form_n"))


def spelling_variants(spark: SparkSession, words: DataFrame, times: int = TIMES) -> DataFrame:
    """Every word with its commoner form and the root of its group.

    ``words`` has distinct words and their counts (word, n). Two words are
    near if one inserted, deleted or replaced letter turns one into the other.
    A word's form is its commonest near word, if that is at least ``times``
    (over 1) as common. Forms have forms in turn; the last one is the root.
    Returns word, form, root, n, n_near and form_n. A word without near words
    has n_near 0; one without a form has none and is its own root.
    """
    words = written(spark, words.select("word", "n"), "variant-words")
    near = near_words(words)
    near = written(spark, words.join(near, "word", "left").withColumn("common", F.col("form_n") >= times * F.col("n")), "variant-links")
    roots = near.filter("common").select("word", F.col("form").alias("root"))
    # counts grow by the factor with each step, which bounds the steps; each round doubles those taken
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(spark, roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "variant-roots")
    return near.join(roots, "word", "left").select(
        "word",
        F.when(F.col("common"), F.col("form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("common"), F.col("form_n")).alias("form_n"),
    )
