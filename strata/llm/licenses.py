"""Find licence notices and identifier tags in documents.

One Aho-Corasick automaton finds all notice phrases and the identifier tag in a text's words in
a single pass. What follows a tag is a licence expression such as `(MIT OR GPL-2.0) AND
BSD-3-Clause WITH some-exception`: a shunting-yard parser brings it into postfix order and
evaluates it.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Notice phrases, as words without punctuation, and the licence each one states.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_PHRASES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"spdx-license-identifier:([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
# How freely a text under a licence may be used; licences not named here count as 0.5.
FREEDOM = {
    "mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "cc-by": 0.9, "mpl-2": 0.7, "lgpl": 0.6,
    "cc-by-sa": 0.6, "gpl-2": 0.4, "gpl-3": 0.4, "agpl-3": 0.3, "cc-by-nc": 0.2, "all-rights-reserved": 0.1,
}
BINDS = {"or": 1, "and": 2, "with": 3}

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)
_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
# Bytes of words as they are, A-Z lowered, all others a space.
WORD_BYTES = bytes(b if b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def label_of(identifier: str) -> str:
    """The label of a licence identifier: lower case, without version details."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    if name.startswith("cc"):
        return re.sub(r"-\d.*$", "", name)
    if name.startswith(("bsd", "lgpl")):
        return name.split("-")[0]
    return re.sub(r"\.0$", "", name)


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences an expression names and how freely they let the text be used.

    `or` leaves the choice of the freer side, `and` binds to the stricter one, `with` adds an
    exception to a licence and changes neither. The expression ends where its grammar does, so
    text behind it is ignored; open parentheses are closed there. Nothing readable: (empty, 0).
    """
    output: list[tuple[set[str], float]] = []
    stack: list[str] = []

    def apply(operator: str) -> None:
        (right, b), (left, a) = output.pop(), output.pop()
        output.append((left, a) if operator == "with" else (left | right, max(a, b) if operator == "or" else min(a, b)))

    def unwind(least: int) -> None:
        while stack and stack[-1] != "(" and BINDS[stack[-1]] >= least:
            apply(stack.pop())

    expect_licence = True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if expect_licence:
            if token == "(":
                stack.append(token)
            elif token == ")" or word in BINDS:
                break
            else:
                label = label_of(token)
                output.append(({label}, FREEDOM.get(label, 0.5)))
                expect_licence = False
        elif token == ")" and "(" in stack:
            unwind(0)
            stack.pop()
        elif word in BINDS:
            unwind(BINDS[word])
            stack.append(word)
            expect_licence = True
        else:
            break
    if expect_licence:  # the expression breaks off behind an operator or "("
        while stack and expect_licence:
            expect_licence = stack.pop() == "("
    while stack:
        if (operator := stack.pop()) != "(":
            apply(operator)
    return output[-1] if output else (set(), 0.0)


@cache
def _automaton() -> ahocorasick.Automaton:
    """Phrases between spaces, each with its number of words, label and whether it is a base one."""
    found = ahocorasick.Automaton()
    for phrase, label in {**MORE_PHRASES, TAG: "", **BASE_PHRASES}.items():
        found.add_word(f" {phrase} ", (len(phrase.split()), label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """The fields of RESULT for one text; NULL is an empty text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    # One character for each byte, so that positions and searches stay cheap.
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts, base, more, tagged = [], set(), {}, False
    at = passed = 0
    for end, (length, label, is_base) in _automaton().iter(joined):
        passed += joined.count(" ", at, end)
        at = end
        if is_base:
            starts.append(passed - length)
            base.add(label)
        if label:
            more[label] = FREEDOM[label]
        tagged |= not label
    scores = list(more.values())
    for expression in EXPRESSION.findall(text) if tagged else ():
        labels, freedom = evaluate(expression)
        if labels:
            more |= dict.fromkeys(labels)
            scores.append(freedom)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(more)), min(scores, default=0.0),
    )


def _scan(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in RESULT.split(", ")]
    found = pd.DataFrame([scan(t) for t in texts], columns=names)
    return found.astype({"first_word": "Int64", "last_word": "Int64"})


def licence_notices(text: str | Column) -> Column:
    """A struct for each text: its words, the places of base phrases, the first and last word at
    which one starts, the base phrases' labels, all labels, and the score.

    The score is how freely the text may be used under the strictest notice or expression in
    it, from 0 to 1; 0 also where no licence is stated.
    """
    return F.pandas_udf(_scan, RESULT)(text)
