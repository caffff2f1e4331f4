"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps or makes
of ``docs``. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import written
from tallyflow.llm.lines import without_common_lines
from tallyflow.llm.mixing import mix
from tallyflow.llm.neardup import near_duplicates
from tallyflow.llm.tokens import VOCABULARY, encode_texts
from tallyflow.llm.toxicity import TOXIC_FROM, labelled_sample, toxicity_score, train_toxicity
from tallyflow.sources.tables import load


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject. Empty ones stay."""
    model = train_toxicity(labelled_sample(docs, load(spark, data_dir, "labels")))
    return docs.filter(toxicity_score(spark, model, F.col("text")) < TOXIC_FROM)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that they share with many others.

    ``n_chars`` is counted anew. A document may become empty; it stays.
    """
    text = F.array_join("kept_lines", "\n")
    kept = without_common_lines(spark, docs).withColumn("text", text)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least doc_id."""
    others = near_duplicates(spark, docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights.

    Rows without a doc_id are taken once.
    """
    taken = mix(spark, docs).groupBy("doc_id").agg(F.max("copies").alias("_copies")).withColumnRenamed("doc_id", "_doc")
    joined = docs.join(taken, F.col("doc_id") == F.col("_doc"), "left")
    times = F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)).cast("int"))
    return joined.withColumn("_time", F.explode(times)).select(*docs.columns)


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens and token_ids."""
    encoded = encode_texts(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", clean_documents),
    ("line dedup", own_lines),
    ("near-duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Every stage is written as Parquet to the shared folder, so that a lost
    executor costs one stage at most.
    """
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, data_dir), name)
    return docs
