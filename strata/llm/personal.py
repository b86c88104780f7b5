"""Find personal data in texts, disguised forms included, at exact source positions.

Plain forms are found by pattern. Disguised ones (`jane (at) mail (dot) example`, spelled-out
digits, look-alike characters, invisible characters) are first brought into plain form by a
chain of transducers, each of which rewrites the text and keeps, for every character, the span
of the source it came from. The same patterns then run over the rewritten text and their
matches are mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from copy import copy
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}


def _any_case(word: str) -> str:
    """A pattern for an ASCII word in upper or lower case, and for no other letters."""
    return "".join(f"[{c}{c.upper()}]" for c in word)


_DIGIT, _DOT = "|".join(map(_any_case, DIGITS)), _any_case("dot")
# Letters of other alphabets that look like Latin ones, and the letters they look like.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoa"))
INVISIBLE = "\xad\u200b\u200c\u200d\u2060\ufeff"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind that stand in plain form, leftmost first, not overlapping in a kind."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    after = 0
    for match in AT.finditer(text) if "@" in text else ():
        start = match.start()
        while start > after and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < match.start():
            found["email"].append((start, match.end()))
            after = match.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match[0].split(".")):
            found["ip"].append(match.span())
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", match[0])) <= 19 and luhn(digits):
            found["card"].append(match.span())
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            found["phone"].append(match.span())
    return found


class Traced:
    """A text with the span of source characters that each of its characters came from."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern, replacement) -> Traced:
        """Replace each match by replacement(match); the new characters come from all of it."""
        parts, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            a, b = match.span()
            new = replacement(match)
            parts += [self.text[at:a], new]
            starts += [self.starts[at:a], np.full(len(new), self.starts[a])]
            ends += [self.ends[at:a], np.full(len(new), self.ends[b - 1])]
            at = b
        if parts:
            self.text = "".join([*parts, self.text[at:]])
            self.starts = np.concatenate([*starts, self.starts[at:]])
            self.ends = np.concatenate([*ends, self.ends[at:]])
        return self


@cache
def _plain_character(c: str) -> str:
    """The ASCII character that c looks like, if there is one; nothing for an invisible one."""
    if c in INVISIBLE:
        return ""
    shown = LOOK_ALIKES.get(c) or unicodedata.normalize("NFKC", c)
    if not shown.isascii() and unicodedata.decimal(c, None) is not None:
        shown = str(unicodedata.decimal(c))
    return shown if len(shown) == 1 and shown.isascii() else c


# Characters that may look like ASCII: invisible ones, Greek, Cyrillic, digits and letters of
# other scripts' compatibility blocks, full-width forms.
FOREIGN = re.compile("[\xad\u0370-\u052f\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\u200b-\u200d\u2024\u2060\u2070-\u209f\u2460-\u249b\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]")
# Two or more spelled digits in a row, or one beside a spoken dot.
SPELLED = re.compile(rf"\b(?:{_DIGIT})(?:(?:[\s-](?:{_DIGIT}))+\b|(?=\s{_DOT}\b))|(?<=\b{_DOT}\s)(?:{_DIGIT})\b")
# One spelled digit beside a numeral.
LONE = re.compile(rf"\b(?:{_DIGIT})(?=[\s-][0-9])|(?<=[0-9][\s-])(?:{_DIGIT})\b")
PLUS = re.compile(rf"\b{_any_case('plus')}\s+(?=[0-9])")
# Blanks before a bracket are taken from their first one on, so that long runs are read once.
_OPEN, _CLOSE = r"(?:(?<!\s)\s++)?[\[({<]\s*+", r"\s*+[\])}>]\s*+"
BRACKETED_AT = re.compile(rf"{_OPEN}(?:{_any_case('at')}|@){_CLOSE}")
BRACKETED_DOT = re.compile(rf"{_OPEN}(?:{_DOT}|\.){_CLOSE}")
# A bare "at" is a word of prose unless a host name with a spoken dot and one of these ends follows.
HOST_ENDS = "com|org|net|edu|gov|mil|info|biz|io|dev|app|ai|de|fr|uk|eu|ca|example|test"
SPOKEN_ADDRESS = re.compile(
    rf"(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+(?:(?:\s+dot\s+|\.)[A-Za-z0-9-]+)*\s+dot\s+(?:{HOST_ENDS})\b)", re.IGNORECASE
)
SPOKEN_DOT = re.compile(r"(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9])", re.IGNORECASE)


BRACKETED = re.compile(r"[\[({<]\s*+(?:[Aa][Tt]|[Dd][Oo][Tt]|[@.])")


@cache
def _signs() -> ahocorasick.Automaton:
    """What every disguise by words without brackets holds somewhere, in lower case."""
    blanks = [c for c in map(chr, range(0x3001)) if c.isspace()]
    found = ahocorasick.Automaton()
    for between in [*blanks, "-"]:
        for a in DIGITS:
            for b in [*DIGITS, *DIGITS.values()]:
                found.add_word(f"{a}{between}{b}", True)
                found.add_word(f"{b}{between}{a}", True)
    for sign in ["dot", *(f"plus{blank}" for blank in blanks)]:
        found.add_word(sign, True)
    found.make_automaton()
    return found


def plain_forms(text: str) -> Iterator[Traced]:
    """The text with its disguises undone; nothing if it shows no sign of any.

    A spelled digit beside a numeral may belong to it or be a word of its own (`one 4111 ...`), so
    a text with such digits comes in both readings.
    """
    foreign = not text.isascii() and FOREIGN.search(text)
    if not foreign and not BRACKETED.search(text) and next(_signs().iter(text.lower()), None) is None:
        return
    spelled = Traced(text)
    if foreign:
        spelled.rewrite(FOREIGN, lambda m: _plain_character(m[0]))
    spelled.rewrite(SPELLED, lambda m: "".join(DIGITS[w] for w in re.split(r"[\s-]+", m[0].lower())))
    readings = [spelled]
    if LONE.search(spelled.text):
        readings.append(copy(spelled).rewrite(LONE, lambda m: DIGITS[m[0].lower()]))
    for traced in readings:
        traced.rewrite(PLUS, lambda m: "+")
        traced.rewrite(BRACKETED_AT, lambda m: "@").rewrite(BRACKETED_DOT, lambda m: ".")
        yield traced.rewrite(SPOKEN_ADDRESS, lambda m: "@").rewrite(SPOKEN_DOT, lambda m: ".")


def find(text: str | None) -> tuple[dict[str, list[tuple[int, int]]], dict[str, list[tuple[int, int]]]]:
    """Plain spans and all spans of each kind, in code points, end exclusive.

    All spans are the plain ones and the disguised ones that reach beyond the plain ones of their
    kind, so a plain fragment does not hide the whole.
    """
    text = text or ""
    plain = plain_spans(text)
    every = {kind: list(spans) for kind, spans in plain.items()}
    for traced in plain_forms(text):
        for kind, spans in plain_spans(traced.text).items():
            for a, b in spans:
                start, end = int(traced.starts[a]), int(traced.ends[b - 1])
                if traced.text[a:b] != text[start:end] and not any(s <= start and end <= e for s, e in every[kind]):
                    every[kind].append((start, end))
    return plain, {kind: sorted(spans) for kind, spans in every.items()}


def listed(spans: dict[str, list[tuple[int, int]]]) -> str:
    """kind:start:end of each span, by kind, then start, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in sorted((s, -e, kind) for kind, spans in find(text)[1].items() for s, e in spans):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, -end)
    return "".join([*parts, text[at:]])


def _find(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        plain, every = find(text)
        rows.append((*(len(plain[kind]) for kind in KINDS), listed(plain), listed(every)))
    return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "plain", "spans"])


def _redact(texts: pd.Series) -> pd.Series:
    return pd.Series([redact(t) for t in texts], dtype=object)


def personal_data(text: str | Column) -> Column:
    """A struct for each text: how many plain e-mail addresses, IP addresses, card numbers and
    phone numbers it holds, and lists of the plain and of all spans. NULL is an empty text."""
    return F.pandas_udf(_find, "n_email long, n_ip long, n_card long, n_phone long, plain string, spans string")(text)


def without_personal_data(text: str | Column) -> Column:
    """Each text with personal data replaced by `[email]`, `[ip]`, `[card]` or `[phone]`."""
    return F.pandas_udf(_redact, "string")(text)
