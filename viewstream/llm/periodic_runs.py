"""Passages that repeat themselves: every stretch of words with a period, found exactly.

A stretch of period p that is at least 2p long holds two neighbouring multiples of
p. So for every p the words at such positions are compared, n/p pairs for a text of
n words, and where they agree a grammar of the text (see ``recompression``) tells how
far the words keep the period to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewstream.llm.recompression import Grammar
from viewstream.llm.texts import id_and_text, slices

MIN_WORDS = 12
PAIRS_AT_ONCE = 1 << 21
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts and, per text, the index of its first word (plus the word count)."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.append(0, np.cumsum(filled))
    ends = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))
    return words.filter(pa.array(filled)), before[ends]


def grid(first: np.ndarray, sizes: np.ndarray, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions at multiples of each period within a text, with the period; the next multiple lies in the text too."""
    sizes = np.where(sizes >= min_words, sizes, 0)
    periods = sizes // 2
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    pairs = (sizes[text] - 1) // period
    total = np.cumsum(pairs)
    cuts = np.append(0, np.flatnonzero(np.diff(total // PAIRS_AT_ONCE)) + 1)
    for a, b in zip(cuts, np.append(cuts[1:], len(text))):
        n = pairs[a:b]
        multiple = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        p = np.repeat(period[a:b], n)
        yield np.repeat(first[text[a:b]], n) + multiple * p, p


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Start, length and period of all runs, by start, within texts that begin at ``first`` in ``words``.

    ``words`` holds numbers from 0, equal for equal words.
    """
    sizes = np.diff(first)
    # Every text follows a symbol of its own, so that nothing reads on from one text into another.
    text = np.repeat(np.arange(len(sizes)), sizes)
    top = int(words.max()) + 1 if len(words) else 0
    symbols = np.insert(words, np.append(first[:-1], len(words)), top + np.arange(len(sizes) + 1))
    shifted = first[:-1] + np.arange(len(sizes)) + 1
    found = []
    for at, p in grid(shifted, sizes, min_words):
        same = np.flatnonzero(symbols[at] == symbols[at + p])
        at, p = at[same], p[same]
        # A run reaches at least three words to one side of a pair, for its length is 12 or more.
        near = lambda k: symbols[np.minimum(at + k, len(symbols) - 1)] == symbols[np.minimum(at + p + k, len(symbols) - 1)]
        likely = np.flatnonzero(near(1) & near(2) | near(-1) & near(-2)) if min_words >= MIN_WORDS else slice(None)
        found.append((at[likely], p[likely]))
    at, p = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(2))
    if not len(at):
        return (np.zeros(0, np.int64),) * 3
    # Only texts with such pairs are compressed.
    used = np.zeros(len(sizes) + 1, dtype=bool)
    owner = np.append(np.repeat(np.arange(len(sizes)), sizes + 1), len(sizes))
    used[owner[at]] = used[-1] = True
    kept = used[owner]
    place = np.cumsum(kept) - 1
    symbols, x = symbols[kept], place[at]
    back = Grammar(symbols[::-1].copy()).common(len(symbols) - x, len(symbols) - x - p)
    earliest = np.flatnonzero(back < p)
    at, p, x, back = at[earliest], p[earliest], x[earliest], back[earliest]
    length = Grammar(symbols).common(x, x + p) + p + back
    whole = np.flatnonzero(length >= np.maximum(min_words, 2 * p))
    start, length, p = (at - back - owner[at] - 1)[whole], length[whole], p[whole]
    order = np.lexsort((p, length, start))
    start, length, p = start[order], length[order], p[order]
    # A stretch has the multiples of its period too; the smallest comes first.
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    return start[new], length[new], p[new]


def repeats(n_words: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which words only repeat a run's first period."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) > 0


def _runs(batches):
    for batch in slices(batches):
        words, first = split_words(batch.column("text"))
        codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        start, length, period = find_runs(codes, first)
        kept = ~repeats(len(codes), start, length, period)
        owner = np.searchsorted(first, start, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - first[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        lines = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[first]), words.filter(pa.array(kept)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(first)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32()), runs),
                pc.binary_join(lines, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            ],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    Words are separated by ASCII white space and compared exactly. A run is a
    stretch of at least 12 words that holds its smallest period at least twice
    and that neither neighbouring word continues. Returns doc_id, n_words, runs
    (start, length and period in words, by start and then length) and collapsed
    (the words kept, joined by one space). Null text counts as empty; rows without
    a doc_id are left out; a row given twice comes back twice.
    """
    return id_and_text(docs).mapInArrow(_runs, SCHEMA)
