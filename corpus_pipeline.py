"""Prepare a document corpus for training a language model, in five stages.

Each stage takes (spark, docs, folder), works on all documents that its predecessor kept and
returns a DataFrame. All but the last return the columns of the documents table; the last returns
each document's token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bytepair, language, mixing, personal, simhash
from strata.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Label each document with its language, learned from the labelled ones; documents without
    any text in letters go. If there is nothing to learn from, the others keep the label they have."""
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of("text", profiles)
    labelled = docs.withColumn("lang", found["lang"])
    return labelled.where(F.col("lang") != language.UNKNOWN).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in all texts."""
    redacted = docs.withColumn("text", personal.without_personal_data("text"))
    return redacted.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources' words stand in the target proportions."""
    return mixing.take_mix(docs, weights=(1.0, 2.0, 3.0), max_epochs=3.0)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode all texts: (doc_id, ids)."""
    return bytepair.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_personal_data", without_personal_data),
    ("mixed_sources", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents in `folder` through all stages; each stage's result is stored as
    Parquet in the session's shared folder and read again by the next."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES):
        path = f"{out}/{place}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
