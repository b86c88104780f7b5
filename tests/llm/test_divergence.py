"""Vocabulary divergences against brute force, on small rows made up for these tests."""

import random
import re
from collections import Counter, defaultdict

from strata.llm import divergence


def brute(rows, least, top):
    groups, frequency = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang or "", source or ""].update(terms)
        frequency[lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in frequency[lang].items() if n >= least]
        own = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum(own.values(), Counter()))
        each = {s: shares(c) for s, c in own.items()}
        for s, p in each.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o.encode()) for o, q in each.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if own[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def made_rows(seed=3, n=300):
    dice = random.Random(seed)
    words = [f"{a}{b}" for a in ("the", "Été", "ñu", "Wort", "ß", "x") for b in ("", "a", "B", "日本", "1", "-")]
    rows = [
        (" ".join(dice.choices(words[: dice.choice((5, 20, 36))], k=dice.randint(0, 40))), dice.choice(("en", "en", "de", None, "")), dice.choice(("s1", "s2", "é", None)))
        for _ in range(n)
    ]
    return [*rows, rows[0], rows[0], (None, "en", "only null"), ("", "xx", "s1"), (" \n12", "xx", "s2"), ("the " * 30_000, "en", "s1")]


def test_divergences_equal_brute_force(spark, monkeypatch):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, term int, rank string")
    want = brute(rows, 10, 7)
    assert {tuple(r) for r in divergence.divergences(docs, 10, 7).collect()} == want
    assert ("xx", "s1", "pair", "s2", 0, 1) in want


def test_stripes_that_leave_a_task_early_are_added_up():
    import pyarrow as pa

    table = pa.Table.from_pylist([
        {"lang": "a", "term": "x", "n_docs": 2, "sources": ["s", "t"], "counts": [1, 2]},
        {"lang": "a", "term": "x", "n_docs": 1, "sources": ["t"], "counts": [5]},
        {"lang": "b", "term": "x", "n_docs": 1, "sources": ["t"], "counts": [5]},
    ])
    assert divergence._added_up(table, 2, open_end=False).to_pylist() == [
        {"lang": "a", "term": "x", "n_docs": 3, "sources": ["s", "t"], "counts": [1, 7]}
    ]
    assert len(divergence._added_up(table, 2, open_end=True)) == 2


def test_no_documents_give_no_divergences(spark):
    assert divergence.divergences(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
