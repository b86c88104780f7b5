"""Words of many texts at once, as arrays: the shared base of operators that hash every word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# One odd 64-bit multiplier for bytes in a word; hashing is modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """base**0 ... base**(n - 1)."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array with a space after each, and where each text starts
    (one more entry than texts). NULL is an empty text."""
    raw = b" ".join([*(t.as_buffer() if t.is_valid else b"" for t in texts.cast(pa.binary())), b""])
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    return np.frombuffer(raw, dtype=np.uint8), np.concatenate(([0], np.cumsum(sizes.astype(np.int64) + 1)))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not ASCII white space; data ends in one."""
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from one running sum over all bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    back, step = inverse(BASE), 1 << 20
    lift, drop = powers(step + 1), powers(step + 1, back)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, origin + step, side="right")))
        piece = data[origin : int(ends[stop - 1])]
        if len(piece) > step:  # a single word longer than a step
            lift, drop = powers(len(piece) + 1), powers(len(piece) + 1, back)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * lift[: len(piece)], dtype=np.uint64)))
        s, e = starts[at:stop] - origin, ends[at:stop] - origin
        out[at:stop] = mixed((sums[e] - sums[s]) * drop[s] + (e - s).astype(np.uint64))
        at = stop
    return out
