"""The corpus operators applied to a folder of corpus tables: each function takes
(spark, folder) and returns one row per document or vector, whose columns summarise what the
operator found (texts and token ids as digests)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bytepair, divergence, language, licenses, mixing, multiindex, personal, repeats, simhash, tokenfiles, vptree
from strata.session import fresh_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes when their names' order gives
    them the weights 1, 2 and 3 in turn and no source is used more than three times over."""
    found = mixing.mix(_documents(spark, folder), weights=(1.0, 2.0, 3.0), max_epochs=3.0)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages of 20 or more words stay only where they
    first stand in the corpus."""
    found = repeats.drop_repeats(_documents(spark, folder), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags in each document."""
    return _documents(spark, folder).select("doc_id", licenses.licence_notices("text").alias("found")).select("doc_id", "found.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    found = _documents(spark, folder).select("doc_id", personal.personal_data("text").alias("found")).select("doc_id", "found.*")
    return found.withColumn("base_sha256", F.sha2(F.col("plain").cast("binary"), 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents; the rest
    is held out to measure accuracy."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in token files of the whole corpus."""
    out = fresh_dir(spark, "tokens")
    tokenfiles.write_tokens(_documents(spark, folder), out, _tokenizer("word_bpe_49k.json"), end_id=1)
    return tokenfiles.read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-pair tokens and of the text they decode to."""
    encoded = bytepair.encode(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), decoded=True)
    numbers = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near-duplicates: how many, and the smallest id of their group."""
    return multiindex.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), least_cosine=0.9)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vptree.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary diverges from other sources of its language, and its ten
    most telling terms; terms in fewer than ten documents of a language are left out."""
    return divergence.divergences(_documents(spark, folder), least_docs=10, top_terms=10)
