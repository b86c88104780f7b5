"""Identify the language of documents by rank-order profiles.

A profile lists a language's most frequent letter sequences of one to three characters in order
of frequency. A document's own list is compared with each profile: every sequence counts by how
many places it stands apart in the two lists, or by the full length of a profile if it is absent
there. The language with the smallest sum is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

LENGTH = 300
UNKNOWN = "und"
PARTS = 64  # that the choice of each language's documents to learn from is spread over
BROADCAST_IDS = 1_000_000


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    every = np.arange(0x110000, dtype=np.int64)
    return np.where([chr(c).isalpha() for c in range(0x110000)], every, 0)


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter sequences of a text, 21 bits a character, and their counts.

    Words stand between blanks; a sequence may begin or end with one blank but not hold one
    inside, and case does not matter.
    """
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    codes = np.concatenate(([0], codes, [0, 0]))
    codes = codes[(codes != 0) | np.concatenate(([True], codes[:-1] != 0))]
    one = codes[codes != 0]
    two = codes[:-1] << 21 | codes[1:]
    three = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[codes[1:-1] != 0]
    return np.unique(np.concatenate((one, two[two != 0], three)), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The most frequent sequences in order; ties by the sequence itself."""
    if len(grams) > 4 * length:  # the rest cannot be among them
        least = np.partition(counts, -length)[-length]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))[:length]]


def learn_profiles(labelled: DataFrame, per_language: int = 1000, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """Each language's most frequent letter sequences, in order.

    Learns from at most `per_language` documents of each language, chosen by a hash of their
    ids. Rows without a text or language are ignored. Only the profiles, `length` numbers for each
    language, come to Spark's driver.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    chosen = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.pmod(F.hash(id_col), F.lit(PARTS)).alias("part"))
    for own in (("lang", "part"), ("lang",)):  # the first of each part before the first of all
        drawn = Window.partitionBy(*own).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= per_language)
    ensure_checkpoint_dir(labelled.sparkSession)
    chosen = chosen.select("id").distinct().checkpoint()
    if chosen.count() <= BROADCAST_IDS:  # otherwise, with very many languages, the texts are shuffled
        chosen = F.broadcast(chosen)
    sample = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).join(
        chosen, "id", "left_semi"
    )

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (lang, _), texts in frame.groupby(["lang", np.arange(len(frame)) // 50])["text"]:  # few at once: arrays are large
                grams, counts = sequences(" ".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    top = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    rows = (
        sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= length)
        .orderBy("lang", "rank").collect()
    )
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Classifier:
    """Compares texts with profiles; holds each known sequence's place in every profile."""

    def __init__(self, profiles: dict[str, list[int]], length: int = LENGTH):
        self.languages, self.length = sorted(profiles), length
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
        # One column more than sequences, for those that no profile has.
        self.places = np.full((len(profiles), len(self.grams) + 1), -1, dtype=np.int64)
        for row, language in enumerate(self.languages):
            own = np.array(profiles[language], dtype=np.int64)
            self.places[row, np.searchsorted(self.grams, own)] = np.arange(len(own))

    def predict(self, text: str | None) -> tuple[str, float]:
        grams, counts = sequences(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = ranked(grams, counts, self.length)
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        places = self.places[:, at]
        apart = np.where(places < 0, self.length, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return self.languages[best], 1.0 - float(apart[best]) / (self.length * len(own))


def language_of(text: str | Column, profiles: dict[str, list[int]]) -> Column:
    """A struct (lang, score) for each text: the nearest profile's language and how near it is,
    from 0 to 1. A text that is NULL or has no letter is `und` with score 0, as is every text
    when there are no profiles; equally near languages give the first by name."""
    model = Classifier(profiles)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    # Otherwise Spark works the language out twice where rows are filtered by it.
    return predict.asNondeterministic()(text)
