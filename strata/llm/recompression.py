"""A run-length grammar of a sequence by recompression, and longest common extensions on it.

Two steps alternate until one symbol is left. Block compression replaces each stretch of equal
symbols by one new symbol. Pair compression splits the alphabet in two and replaces each left
symbol that a right one follows, together with it, by a new symbol. Both look at neighbours
only, so equal stretches of the sequence are compressed alike but for their ends. How far two
positions agree is therefore found by climbing levels while they agree and descending where
they first differ: a few steps per level, and levels grow with the logarithm of the length.
All queries of a batch are answered together, a level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """A level's symbols and how the next level groups them."""

    symbols: np.ndarray
    parent: np.ndarray  # index of the group that holds each symbol
    first: np.ndarray  # first symbol of each group, then the number of symbols
    blocks: bool  # whether the groups are stretches of equal symbols

    def mirrored(self) -> Level:
        """The same level for the sequence read backwards."""
        return Level(
            self.symbols[::-1], len(self.first) - 2 - self.parent[::-1], len(self.symbols) - self.first[::-1], self.blocks
        )


def _renamed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Consecutive numbers for the distinct pairs (a, b) of small whole numbers."""
    return np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)[1]


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of a sequence of whole numbers from 0 to below 2**31."""
    levels: list[Level] = []
    dice = np.random.default_rng(0)
    while len(symbols) > 1:
        blocks = len(levels) % 2 == 0
        starts = np.ones(len(symbols), dtype=bool)
        if blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:
            right = dice.integers(0, 2, int(symbols.max()) + 1, dtype=np.int8)[symbols]
            turns = np.diff(right)
            # Of the two ways to call the halves left and right, take the one with more pairs.
            starts[1:] = turns != (1 if 2 * (turns == 1).sum() >= (turns != 0).sum() else -1)
        first = np.append(np.flatnonzero(starts), len(symbols))
        levels.append(Level(symbols, np.cumsum(starts) - 1, first, blocks))
        sizes = np.diff(first)
        second = sizes if blocks else np.where(sizes == 2, symbols[np.minimum(first[:-1] + 1, len(symbols) - 1)] + 1, 0)
        symbols = _renamed(symbols[first[:-1]], second)
    return levels


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of different positions, how many symbols from there on are equal.

    The sequence must end in a symbol that it holds nowhere else.
    """
    at, other = a.copy(), b.copy()
    differ_at = np.zeros(len(a), dtype=np.int64)
    climbing = np.arange(len(a))
    top = 0
    for top, level in enumerate(levels):
        x, y = at[climbing], other[climbing]
        equal = level.symbols[x] == level.symbols[y]
        differ_at[climbing[~equal]] = top
        climbing, x, y = climbing[equal], x[equal], y[equal]
        if not len(climbing):
            break
        # Inside a group, go on to the end of the nearer one.
        inside = (level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y)
        if level.blocks:
            step = np.minimum(level.first[level.parent[x] + 1] - x, level.first[level.parent[y] + 1] - y)
        else:
            step = 1
        x, y = x + inside * step, y + inside * step
        ready = (level.first[level.parent[x]] == x) & (level.first[level.parent[y]] == y)
        at[climbing], other[climbing] = np.where(ready, level.parent[x], x), np.where(ready, level.parent[y], y)
        differ_at[climbing[~ready]] = top  # one still inside its block, the other past its own
        climbing = climbing[ready]
    for below in range(top - 1, -1, -1):
        level = levels[below]
        down = np.flatnonzero(differ_at > below)
        px, py = at[down], other[down]
        x, y = level.first[px], level.first[py]
        step = np.minimum(level.first[px + 1] - x, level.first[py + 1] - y) if level.blocks else 1
        same = level.symbols[x] == level.symbols[y]
        at[down], other[down] = x + same * step, y + same * step
    return at - a
