"""Document fingerprints from the words that follow very common ones.

Common words such as articles stand all over running text, but hardly in menus, tables and
headers. Each of them is an anchor, and the next few words that are not anchors form a chain.
The set of all chains is the document's fingerprint; how alike two documents are is the Jaccard
similarity of their sets. Most pairs need no comparison: sets whose sizes differ too much cannot
reach a wanted similarity, so sets are sorted into bands of sizes, and only those of the same or
neighbouring bands are compared.

Everything here is a column expression made of Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The commonest words of English, German, French and Spanish.
ANCHORS = tuple("""
the of and to a in is that it for was on
der und die in zu den von das mit sich des
de la le et les des en un du une que est
de la que el en los se del y un por las
""".split())
SEPARATOR = r"[^\p{L}\p{N}]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column | str, anchors: Sequence[str] = ANCHORS, chain: int = 3) -> Column:
    """The fingerprint of a text: an ascending array of distinct longs, one per anchor and the up to
    `chain` other words that follow it.

    Letter case and all signs between words are ignored. The start of the text is an anchor too. A
    text without any other anchor also gets a signature of all its words, so that short texts and
    lists that differ have different fingerprints. NULL counts as an empty text; all texts without
    words have the same fingerprint.
    """
    text = F.col(text) if isinstance(text, str) else text
    # The blank in front makes the first piece empty: it stands for the start of the text.
    pieces = F.split(F.lower(F.concat(F.lit(" "), F.coalesce(text, F.lit("")))), SEPARATOR)

    def common(word: Column) -> Column:
        return word.isin(*dict.fromkeys(anchors))

    def found(words: Column) -> Column:
        at = F.filter(F.transform(words, lambda w, i: F.when((i == 0) | common(w), i)), lambda i: i.isNotNull())
        others = F.filter(words, lambda w: (w != "") & ~common(w))
        return _let(at, lambda at: _let(others, lambda others: F.concat(
            # Before the anchor at piece i stand as many anchors as its own place among them; the rest are others.
            F.transform(at, lambda i, place: F.xxhash64(F.get(words, i), *[F.get(others, i - place + k) for k in range(chain)])),
            F.when(F.size(at) == 1, F.array(F.xxhash64(others))).otherwise(F.array().cast("array<bigint>")),
        )))

    return F.sort_array(F.array_distinct(_let(pieces, found)))


def size_band(size: Column, least: float) -> Column:
    """The band of a set's size. Sets that are `least` alike stand in the same or neighbouring bands."""
    return F.floor(F.log(size.cast("double")) / -math.log(least) + 1e-9)


def likeness(a: Column | str, b: Column | str, least: float = 0.8) -> Column:
    """The Jaccard similarity of two fingerprints, from 0 to 1; 0 where it is below `least` (over 0
    and below 1). Only sets whose sizes allow more are compared."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    near = F.abs(size_band(F.size(a), least) - size_band(F.size(b), least)) <= 1
    near &= F.least(F.size(a), F.size(b)) >= F.greatest(F.size(a), F.size(b)) * least
    found = _let(F.size(F.array_intersect(a, b)), lambda both: both / (F.size(a) + F.size(b) - both))
    return F.when(a == b, 1.0).when(near, _let(found, lambda x: F.when(x >= least, x).otherwise(0.0))).otherwise(0.0)


def fingerprint_text(signatures: Column | str) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")
