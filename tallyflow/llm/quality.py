"""Quality rules: one table of thresholds, compiled into one projection.

A rule names a ratio of a text's counts and the range that good text stays
in. ``compile_rules`` turns the table into a single boolean column, so that
Spark evaluates all rules in one pass over the text, without user functions
and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import whole_text
from tallyflow.sources.tables import load

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with be as by this are at from "
    "der die und in den von zu das mit sich auf des für ist nicht im dem ein eine als "
    "de la le et les des en un du une que est pour qui dans au sur pas par avec "
    "el y los se del las por con no para su al lo"
).split()


class Rule(NamedTuple):
    """``count / per`` must lie between ``least`` and ``most``."""

    name: str
    count: str
    per: str
    least: float
    most: float


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols per word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("share of stop words", "n_stop_words", "n_words", 0.03, 1.0),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def compile_rules(rules: Sequence[Rule]) -> Column:
    """True where a row's counts satisfy every rule. A ratio to zero passes."""
    within = [(F.col(r.count) >= r.least * F.col(r.per)) & (F.col(r.count) <= r.most * F.col(r.per)) for r in rules]
    return reduce(lambda a, b: a & b, within, F.lit(True))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that a text holds twice or more.

    Windows are compared by 64-bit hash. Sorting the hashes with their
    positions puts equal windows side by side, so the work stays in
    proportion to the text even where it repeats itself throughout.
    """
    codes = F.transform(words, lambda w: F.xxhash64(w))

    def positions(hashes: Column) -> Column:
        """Ascending positions of the windows that occur more than once."""
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twin = lambda ordered: F.filter(
            F.transform(
                ordered,
                lambda x, n: F.when((F.get(ordered, n - 1)["h"] == x["h"]) | (F.get(ordered, n + 1)["h"] == x["h"]), x["i"]),
            ),
            lambda i: i.isNotNull(),
        )
        return F.array_sort(_let(placed, twin))

    def covered(starts: Column) -> Column:
        """Words under windows that begin at ascending ``starts``."""
        steps = F.transform(starts, lambda i, n: F.least(F.coalesce(F.get(starts, n + 1) - i, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(codes: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(codes) - window), lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(window))))
        return F.when(F.size(codes) <= window, 0).otherwise(
            _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_let(positions(h), covered)))
        )

    return _let(codes, count).cast("long")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, though used several times."""
    return F.transform(F.array(value), use)[0]


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and the counts that rules refer to, for every whole text."""
    whole = whole_text(text)
    bare = F.translate(whole, BLANKS, "")
    lines = F.filter(F.split(whole, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = F.filter(F.split(F.translate(whole, BLANKS[1:], " " * (len(BLANKS) - 1)), " ", -1), lambda w: w != "")
    stop_words = F.array(*map(F.lit, dict.fromkeys(STOP_WORDS)))
    split = docs.select("doc_id", whole.alias("whole"), bare.alias("bare"), words.alias("words"), lines.alias("lines"))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length("bare").cast("long").alias("word_chars"),
        (F.char_length("bare") - F.char_length(F.translate("bare", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.array_contains(stop_words, F.lower(w)))).cast("long").alias("n_stop_words"),
    )


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts of every text, ``base_failed`` and ``kept``.

    A text under 20 words, or with over 30% of its words in repeated windows,
    fails at once; so do empty and null texts. The others are kept if they
    satisfy every rule.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = text_counts(docs).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & compile_rules(rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(load(spark, data_dir, "documents")).select(*columns)
