"""Licence phrases and undisguised personal data against direct searches, on random made-up texts."""

import random
import re

from strata.llm import licenses, personal

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def test_licence_phrases_equal_a_search_word_by_word():
    dice = random.Random(11)
    words = [w for phrase in PHRASES for w in phrase.split()] + ["MIT", "Under", "é", "x²"]
    for _ in range(3000):
        text = "".join(dice.choice(words) + dice.choice([" ", " ", "-", "\n", ". "]) for _ in range(dice.randint(0, 25)))
        if dice.random() < 0.5:
            text += dice.choice(list(PHRASES)).upper()
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (at, label) for phrase, label in PHRASES.items() for at in range(len(found))
            if found[at : at + len(phrase.split())] == phrase.split()
        ]
        starts, named = [at for at, _ in places], {label for _, label in places}
        got = licenses.scan(text)
        assert got[:5] == (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(named))), text
        assert named <= set(got[5].split(",")) and 0 <= got[6] <= 1


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _direct(text):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if holds(m)] for kind, (pattern, holds) in kinds.items()}


def test_plain_personal_data_equals_a_direct_search():
    dice, seen = random.Random(12), dict.fromkeys(personal.KINDS, 0)
    pieces = ["a@b.co", "x.y@z", "10.0.0.1", ".300", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (555) 010-9999", "+49", "0", "7", "é", "@", ".", "-", " ", " ", "one", "dot"]
    for _ in range(5000):
        text = "".join(dice.choices(pieces, k=dice.randint(0, 12)))
        plain, every = personal.find(text)
        want = _direct(text)
        assert {kind: [tuple(s) for s in plain[kind]] for kind in personal.KINDS} == want, text
        for kind, spans in want.items():
            seen[kind] += len(spans)
            assert set(spans) <= {tuple(s) for s in every[kind]}, text
    assert min(seen.values()) > 100
