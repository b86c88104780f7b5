"""Document fingerprints against a plain version, on texts made up for these tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import spotsigs


def chains(text, chain=3):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    others = [w for w in words if w not in spotsigs.ANCHORS]
    found, before = {("", *others[:chain])}, 0
    for w in words:
        if w in spotsigs.ANCHORS:
            found.add((w, *others[before : before + chain]))
        else:
            before += 1
    return found if len(others) < len(words) else found | {tuple(others) + ("all",)}


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(4)
    words = "the of and la der cat Dog été naïve x1 run blue tree stone".split()
    made = [" ".join(dice.choices(words, k=dice.randint(1, 60))) for _ in range(25)]
    return [*made, made[0] + ".", made[1].upper(), made[2] + " and one more cat", "", None, "...", "the", "of", "a b c d", "a b c e", "cat, dog", "the cat " * 30_000]


def test_likeness_equals_plain_sets(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", spotsigs.signatures("text").alias("s"))
    pairs = rows.crossJoin(rows.toDF("j", "t"))
    for least in (0.2, 0.8):
        for r in pairs.select("i", "j", spotsigs.likeness("s", "t", least).alias("x")).collect():
            a, b = chains(texts[r.i]), chains(texts[r.j])
            want = len(a & b) / len(a | b)
            assert r.x == pytest.approx(want if want >= least else 0), (texts[r.i], texts[r.j])


def test_fingerprints_are_built_in_expressions(spark, texts):
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select(spotsigs.fingerprint_text(spotsigs.signatures("text")).alias("f"))
    assert "Python" not in frame._jdf.queryExecution().executedPlan().toString()
    found = [r.f for r in frame.collect()]
    assert found[0] == found[25] and found[1] == found[26] and found[2] != found[27]
    assert found[28] == found[29] == found[30] and len(set(found[30:36])) == 6
    assert all(len(f) % 16 == 0 and f for f in found)
    assert frame.where(F.lit(False)).collect() == []
