"""Corpus operators against brute force, on small rows made up for these tests."""

import os
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from strata.llm import bytepair, language, licenses, mixing, multiindex, personal, repeats, simhash, tokenfiles, vptree

SCHEMA = "doc_id long, text string, source string, node string"
WORDS = [f"w{i}" for i in range(50)]


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(5)
    texts = [" ".join(dice.choices(WORDS, k=dice.randint(0, 120))) for _ in range(40)]
    texts += [texts[3], texts[3] + " tail", texts[4] + "\t" + texts[5], "one", "", None, " \n ", " ".join(WORDS * 40)]
    made = [(i, t, f"s{i % 4}" if i % 5 else None, "clash") for i, t in enumerate(texts)]
    return [*made, made[7], (None, texts[8], "s1", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "A b c d e f".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).lower(), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(" A  b\tc d e f ") == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_close_fingerprints_equal_brute_force(spark):
    dice = random.Random(1)
    prints = [dice.getrandbits(64) for _ in range(60)]
    for base in prints[:20]:
        for _ in range(3):
            base ^= sum(1 << b for b in dice.sample(range(64), dice.randint(1, 5)))
            prints.append(base)
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    label = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and label[b] < label[a]:
                    label[a], changed = label[b], True
    found = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert {p: {r.node: r.component for r in found}.get(p, p) for p in signed} == label


def test_one_document_of_each_group_stays(docs, empty, rows):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 3 in ids and 40 not in ids and None not in ids
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_mix_reaches_its_targets(docs, empty):
    found = mixing.mix(docs, (1.0, 2.0, 3.0)).collect()
    assert len(found) == docs.count() and found and max(r.copies for r in found) <= 3
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs, (1.0, 2.0, 3.0)).collect()))
    assert mixing.mix(empty, (1.0,)).count() == mixing.take_mix(empty, (1.0,)).count() == 0


def test_columns_of_any_name_come_through(spark):
    names = ["doc_id", "text", "source", "copies", "_text", "_copies", "_key", "_n", "n", "key", "row", "chosen", "text_hash", "group", "own_id"]
    made = [(i, f"words of text {i} " * 9, "s", *range(i, i + 12)) for i in range(20)]
    table = spark.createDataFrame(made, names)
    assert sorted(map(tuple, mixing.take_mix(table, (1.0,)).collect())) == made
    assert set(map(tuple, simhash.drop_near_duplicates(table).collect())) <= set(made)
    assert mixing.take_mix(table, (1.0,)).columns == simhash.drop_near_duplicates(table).columns == names


def test_targets_stop_at_the_limit(spark):
    sources = spark.createDataFrame([("a", 10, 100.0), ("b", 90, 1.0), ("c", 100, 1.0), ("d", 0, 1.0)], "source string, source_size long, weight double")
    assert {r.source: r.target for r in mixing.water_fill(sources).collect()} == {"a": 30.0, "b": 85.0, "c": 85.0, "d": 0.0}


def test_repeats_equal_brute_force(docs, empty, rows, monkeypatch):
    seen, want = set(), []
    for doc_id, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    found = repeats.drop_repeats(docs).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_removed, r.kept)) for r in found)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in found)
    assert repeats.drop_repeats(empty).count() == 0


def test_licence_expressions():
    assert licenses.evaluate("(MIT OR GPL-2.0-only) AND BSD-3-Clause") == ({"mit", "gpl-2", "bsd"}, 1.0)
    assert licenses.evaluate("MIT AND GPL-3.0 WITH some-exception */") == ({"mit", "gpl-3"}, 0.4)
    assert licenses.evaluate("OR") == licenses.evaluate("") == (set(), 0.0)
    found = licenses.scan("Under the MIT  License, under THE mit license. CC-BY-NC")
    assert found[:5] == (11, 3, 0, 8, "cc-by-nc,mit")
    assert licenses.scan(None) == (0, 0, None, None, "", "", 0.0)


def test_personal_data_plain_and_disguised():
    # Invented addresses and numbers.
    text = "x jo.e@mail.example.com, 10.0.0.300, 10.0.0.3, 4111 1111 1111 1111 +1 (555) 010-9999"
    plain, every = personal.find(text)
    assert plain == every
    assert [text[s:e] for kind in personal.KINDS for s, e in plain[kind]] == [
        "jo.e@mail.example.com", "10.0.0.3", "4111 1111 1111 1111", "+1 (555) 010-9999"
    ]
    assert personal.redact("ask jane (at) mail dot example dot com now") == "ask [email] now"
    assert personal.redact("ip one nine two dot one six eight dot one dot seven") == "ip [ip]"
    assert personal.redact("pаt＠exаmple.com") == "[email]"
    for whole in ("jane.dоe@example.com", "jane@mail.exаmple.com"):  # a Cyrillic letter on either side
        assert personal.redact(f"ask {whole} now") == "ask [email] now"
    assert personal.redact("call plus 49 30 1234567") == "call [phone]"
    assert personal.redact("ask jane (  at  ) mail.com") == "ask [email]"
    assert personal.redact("pay 4111 1111 1111 111 one now") == "pay [card] now"
    assert personal.redact("one 4111-1111-1111-one one one one") == "one [card]"
    assert personal.redact("ſix seven dot fİve") == "ſix seven dot fİve"
    prose = "Look at the dot on one two maps at home"
    assert personal.redact(prose) == prose and personal.redact(None) is None


def test_language_profiles(spark):
    dice = random.Random(2)
    spoken = {"en": "the and of with that from".split(), "de": "der und mit nicht schön einer".split()}
    made = [(i, " ".join(dice.choices(spoken[lang], k=30)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    labelled = spark.createDataFrame([*made, (90, None, "en"), (91, "x", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(labelled.where("doc_id < 30 or doc_id > 80"))
    found = labelled.select("doc_id", "lang", language.language_of("text", profiles).alias("f")).where("doc_id between 30 and 89").collect()
    assert len(found) == 10 and all(r.f.lang == r.lang and 0 < r.f.score <= 1 for r in found)
    assert language.Classifier(profiles).predict(" 12 !") == language.Classifier({}).predict("word") == ("und", 0.0)


def test_texts_are_classified_once(spark):
    table = spark.createDataFrame([(1, "the cat", "en", "s", 7), (2, "le chat", "fr", "s", 7)], "doc_id long, text string, lang string, source string, n_chars long")
    plan = corpus_pipeline.known_language(spark, table, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_unlabelled_documents_stay(spark):
    made = [(1, "some words", None), (2, " 12 !", None), (3, None, None), (4, "слово", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(made, "doc_id long, text string, lang string"), "")
    assert sorted(tuple(r) for r in kept.collect()) == [made[0], made[3]]


def test_byte_pairs_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, codec, dice = Tokenizer.from_file(path), bytepair.Codec(path), random.Random(3)
    texts = ["".join(dice.choices("ab'st  \n\téß漢🎉Z09²,.!-　", k=dice.randint(0, 40))) for _ in range(500)]
    for text in [*texts, "a <|endoftext|> b", "a" * 3000, "  x ", "don't"]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_long_words_take_time_in_proportion():
    import time

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, library = bytepair.Codec(path), Tokenizer.from_file(path)
    dice = random.Random(3)
    mixed = "".join(dice.choices("abcdeé日", k=20_000))
    assert codec.encode(mixed).tolist() == library.encode(mixed, add_special_tokens=False).ids

    def seconds(n):
        start = time.process_time()
        assert codec.encode("ab" * n + "c").tolist() == library.encode("ab" * n + "c", add_special_tokens=False).ids
        return time.process_time() - start

    seconds(1000)
    assert seconds(200_000) < 12 * seconds(50_000) + 0.5


def test_words_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), tokenfiles.WordEncoder(path)
    # U+0958 is taken apart into a letter and a mark.
    for text in ["Kİ.", "Kİ, İ.", "\u0958.", "<|ENDOFTEXT|>", "a<|EndOfText|>. <|endoftext|>", "Schön. École, Word."]:
        assert np.frombuffer(encoder.encode(text), encoder.width).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    tokenfiles.write_tokens(docs, str(tmp_path / "out"), path, end_id=1)
    found = tokenfiles.read_tokens(spark, str(tmp_path / "out")).orderBy("start").collect()
    text_of = {r[0]: r[1] for r in rows}
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is None, i or 0))
    for row in found:
        want = [*library.encode(text_of[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)


@pytest.fixture(scope="module")
def vectors(spark):
    dice = np.random.default_rng(4)
    made = dice.normal(size=(300, 16))
    made[200:250] = made[:50] + 0.05 * dice.normal(size=(50, 16))
    made[250:] = made[60]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None, *[1.0] * 15])]
    return made, spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(made)), *odd], "vec_id long, embedding array<double>")


def test_embedding_duplicates_equal_brute_force(vectors):
    made, table = vectors
    units = made / np.linalg.norm(made, axis=1)[:, None]
    linked = units @ units.T >= 0.9
    found = {r.vec_id: r for r in multiindex.near_duplicates(table, recall=1.0).collect()}
    assert len(found) == 304 and [found[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert found[250].component_id == found[60].component_id and found[901].n_links == 0 and found[900].kept
    assert multiindex.near_duplicates(table.where("false")).count() == 0


def test_most_links_are_found_in_few_directions(spark):
    dice = np.random.default_rng(8)
    made = dice.normal(size=(3000, 4)) @ dice.normal(size=(4, 64))
    units = made / np.linalg.norm(made, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    near = (units @ units.T >= 0.9).sum(axis=1) - 1
    counts = np.array([r.n_links for r in multiindex.near_duplicates(table).sort("vec_id").collect()])
    assert 0.985 <= counts.sum() / near.sum() <= 1
    assert counts.sum() % 2 == 0 and (counts <= near).all()  # each link has two ends


def test_links_count_for_both_ends(spark):
    dice = np.random.default_rng(9)
    made = dice.normal(size=(400, 3)) @ dice.normal(size=(3, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    counts = {r.vec_id: r.n_links for r in multiindex.near_duplicates(table, recall=0.5, codebook=8).collect()}
    assert sum(counts.values()) % 2 == 0


def test_few_links_prove_no_reach():
    assert multiindex.least_reach({0: 50}, 0.99) == multiindex.least_reach({}, 0.99) == 1
    assert multiindex.least_reach({0: 9000, 30: 900, 60: 90, 90: 10}, 0.99) == 0.6


def test_nearest_vectors_equal_brute_force(vectors):
    made, table = vectors
    found = vptree.nearest(table, table.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect()
    for query in range(0, 300, 20):
        scores = vptree.products(made[query : query + 1], made)[0]
        scores[query] = -np.inf
        assert [r.vec_id for r in found if r.query_id == query] == np.lexsort((np.arange(300), -scores))[:7].tolist()
    assert vptree.nearest(table.where("false"), table).count() == 0


def test_tree_search_is_exact():
    dice = np.random.default_rng(6)
    points, queries = dice.normal(size=(3000, 4)), dice.normal(size=(20, 4))
    scores, _ = vptree.Tree(points, np.arange(3000)).search(queries, np.full(20, -1), 10)
    assert (scores == -np.sort(-vptree.products(queries, points), axis=1)[:, :10]).all()
