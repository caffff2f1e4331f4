"""Toxicity scores from a character n-gram classifier.

A text's features are the character n-grams it contains, each scaled by its
naive Bayes log-count ratio: how much commoner it is among toxic than among
clean texts. A logistic regression over the scaled features gives the score.
It is trained on a bounded, repeatable sample of the labelled texts, in one
task; scoring runs over every whole text, batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import whole_text
from tallyflow.sources.tables import load

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 22
TOXIC_FROM = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the n-gram buckets that tell toxic from clean texts."""

    buckets: bytes
    weights: bytes
    bias: float


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all character n-grams of a text, in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, found = codes, []
    for n in range(2, LONGEST + 1):
        grams = grams[:-1] * np.uint32(16777619) + codes[n - 1 :]
        if n >= SHORTEST:
            found.append(((grams ^ np.uint32(n * 2654435761 % 2**32)) * np.uint32(2246822507)) >> np.uint32(32 - BUCKET_BITS))
        if len(grams) < 2:
            break
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _fit(texts: list[str], labels: np.ndarray, min_texts: int, min_ratio: float, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets, their weights and the bias, from labelled texts."""
    last = np.zeros(1 << BUCKET_BITS, np.int32)

    def distinct(text: str) -> np.ndarray:
        grams = ngram_buckets(text)
        order = np.arange(len(grams), dtype=np.int32)
        last[grams] = order
        return grams[last[grams] == order]

    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for text, label in zip(texts, labels):
        counts[label][distinct(text)] += 1
    totals = np.bincount(labels, minlength=2)
    if not totals.all():
        # one class alone tells nothing: every text gets the score of that class
        return np.zeros(0, np.uint32), np.zeros(0), 10.0 if totals[1] else -10.0
    buckets = np.flatnonzero(counts[0] + counts[1] >= min_texts)
    clean, toxic = counts[:, buckets]
    ratio = np.log((toxic + 1) / (totals[1] + 2)) - np.log((clean + 1) / (totals[0] + 2))
    telling = np.abs(ratio) >= min_ratio
    buckets, ratio = buckets[telling], ratio[telling]
    del counts, clean, toxic, telling
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[buckets] = np.arange(len(buckets))
    rows = [(found := place[distinct(text)])[found >= 0] for text in texts]
    row, column = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows]), np.concatenate(rows)
    value, size = ratio[column], len(buckets)

    # Nesterov's accelerated gradient, with the step that the data's largest curvature allows
    direction = np.ones(size)
    curvature = 0.0
    for _ in range(20):
        seen = np.bincount(row, value * direction[column], len(rows))
        direction = np.bincount(column, value * seen[row], size)
        curvature = float(np.linalg.norm(direction)) or 1.0
        direction /= curvature
    # toxic texts are rare, so each class gets half of the weight
    share = len(rows) / 2 / totals
    step = 1 / (curvature * share.max() / 4 / len(rows) + penalty)
    weights = ahead = np.zeros(size)
    bias, momentum = 0.0, 1.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.bincount(row, value * ahead[column], len(rows)) - bias)) - labels) * share[labels]
        moved = ahead - step * (np.bincount(column, value * error[row], size) / len(rows) + penalty * ahead)
        bias -= 2 * error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return buckets.astype(np.uint32), ratio * weights, float(bias)


def train_toxicity(
    labelled: DataFrame, min_texts: int = 3, min_ratio: float = 1.0, penalty: float = 1e-3, steps: int = 300
) -> ToxicityModel:
    """Fit the classifier on rows of ``text`` and ``toxic`` (0 or 1).

    The rows go to one task, so the caller bounds them. Null texts count as
    empty. Without rows of both classes, every text scores as the class
    that there is, or as clean. An n-gram is a feature if it is in at least
    ``min_texts`` texts and its log-count ratio is ``min_ratio`` or more.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        buckets, weights, bias = _fit(list(rows["text"]), rows["toxic"].to_numpy(np.int64), min_texts, min_ratio, penalty, steps)
        yield pd.DataFrame({"buckets": [buckets.tobytes()], "weights": [weights.astype(np.float32).tobytes()], "bias": [bias]})

    rows = labelled.select(whole_text().alias("text"), F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    found = rows.repartition(1).mapInPandas(fit, "buckets binary, weights binary, bias double").collect()
    return ToxicityModel(bytes(found[0].buckets), bytes(found[0].weights), found[0].bias) if found else ToxicityModel(b"", b"", -10.0)


@lru_cache(maxsize=2)
def _tables(model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    known, weights = np.zeros(1 << BUCKET_BITS, bool), np.zeros(1 << BUCKET_BITS, np.float32)
    buckets = np.frombuffer(model.buckets, np.uint32)
    known[buckets], weights[buckets] = True, np.frombuffer(model.weights, np.float32)
    return known, weights


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability, from 0 to 1, that a text is toxic. Null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known, weights = _tables(shared.value)
        sums = []
        for whole in texts:
            grams = ngram_buckets(whole or "")
            sums.append(weights[np.unique(grams[known[grams]])].sum(dtype=np.float64))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums) + shared.value.bias, -50, 50))))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> DataFrame:
    """Labelled texts to learn from: at most ``max_rows``, half of them per class.

    Held-out documents never enter. The rows are those with the smallest
    hashes of their ids, so every run takes the same.
    """
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = [usable.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted.

    Learns from ``labels`` outside the held-out third; ``predicted`` is 1
    from a score of 0.7. Empty and null texts get the score of no features.
    """
    docs = load(spark, data_dir, "documents")
    model = train_toxicity(labelled_sample(docs, load(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
