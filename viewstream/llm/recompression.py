"""Recompression: a run-length grammar of a sequence that tells how far two positions read alike.

The sequence is shortened in turns. A block step replaces each stretch of one
repeated symbol by a single symbol; a pair step deals the symbols into left and
right ones at random and replaces each left symbol followed by a right one. Where
equal stretches are cut depends only on their own symbols, so they get the same
symbols on every level, but for their ends. A comparison therefore climbs while
whole phrases match and goes down again where they stop, in as many steps as the
grammar has levels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from viewstream.llm.texts import mix


class Step:
    """One level's symbols and how they are grouped into the phrases of the next level."""

    def __init__(self, symbols: np.ndarray, opens: np.ndarray, blocks: bool):
        self.symbols, self.opens, self.blocks = symbols, opens, blocks
        self.phrase = np.cumsum(opens) - 1
        self.starts = np.append(np.flatnonzero(opens), len(symbols))

    def next_level(self) -> tuple[np.ndarray, int]:
        """The phrases as symbols, equal for equal phrases, and how many different ones there are."""
        first, size = self.symbols[self.starts[:-1]], np.diff(self.starts)
        rest = size if self.blocks else np.where(size == 2, self.symbols[self.starts[1:] - 1] + 1, 0)
        codes, different = pd.factorize(first * (int(rest.max()) + 1) + rest)
        return codes.astype(np.int64), len(different)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are equal from a and b to the end of the shorter phrase, for phrases that differ or begin before them."""
        length = np.minimum(self.starts[self.phrase[a] + 1] - a, self.starts[self.phrase[b] + 1] - b) if self.blocks else 1
        return np.where(self.symbols[a] == self.symbols[b], length, 0)


class Grammar:
    """The grammar of ``symbols``, small whole numbers of which the last occurs nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.steps = []
        different = len(np.unique(symbols))
        while different < len(symbols):
            repeats = np.append(False, symbols[1:] == symbols[:-1])
            blocks = bool(repeats.any())
            if not blocks:
                left = mix(symbols.astype(np.uint64) + np.uint64(len(self.steps) << 40)) & np.uint64(1) == 0
                repeats[1:] = left[:-1] & ~left[1:]
            self.steps.append(Step(symbols, ~repeats, blocks))
            symbols, different = self.steps[-1].next_level()

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for arrays of different positions."""
        begin, a, b = a, a.copy(), b.copy()
        level = np.full(len(a), len(self.steps))
        climbing = np.arange(len(a))
        for k, step in enumerate(self.steps):
            x, y = a[climbing], b[climbing]
            inside = np.flatnonzero(~(step.opens[x] & step.opens[y]))
            n = step.shared(x[inside], y[inside])
            x[inside] += n
            y[inside] += n
            ended = np.zeros(len(x), dtype=bool)
            # Phrases of different lengths end apart; the symbols there differ.
            ended[inside] = (n == 0) | ~(step.opens[x[inside]] & step.opens[y[inside]])
            a[climbing], b[climbing] = np.where(ended, x, step.phrase[x]), np.where(ended, y, step.phrase[y])
            level[climbing[ended]] = k
            climbing = climbing[~ended]
        for k in range(len(self.steps) - 1, -1, -1):
            step, down = self.steps[k], np.flatnonzero(level > k)
            x, y = step.starts[a[down]], step.starts[b[down]]
            n = step.shared(x, y)
            a[down], b[down] = x + n, y + n
        return a - begin
