"""Packs tokenised documents into fixed windows by non-negative least squares.

Documents are cut into whole windows and one shorter rest each. The rests are
packed from the histogram of their lengths alone: combinations of two or three
lengths that fill a window are weighted by least squares against the histogram,
the weights are rounded to repeat counts, and what is left over is laid end to
end and cut at window borders. Only the histogram and the resulting plan, whose
sizes depend on the window and not on the data, pass through the driver.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from viewstream.llm.texts import BASE, BYTE_CODES, documents, id_and_text, materialize, mix, slices, text_buffer

WINDOW = 1024
END_ID = 0
BUCKETS = 64
KNOWN_WORDS = 1_000_000
RANKS = 1 << 44
PIECES = "doc_id long, start long, length long, doc_tokens long, ids array<int>"

_CODE = np.arange(256)
_LETTER = ((_CODE | 32) >= 97) & ((_CODE | 32) <= 122) & (_CODE < 128)
_SPACE = (_CODE == 32) | ((_CODE >= 9) & (_CODE <= 13))
_VISIBLE = (_CODE > 32) & (_CODE < 127)


class Vocabulary:
    """A tokenizer that remembers the ids of the words it has met, by their 64-bit hashes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def find(self, hashes: np.ndarray, words) -> np.ndarray:
        """Entries of the sorted distinct ``hashes``; ``words(i)`` gives the text of the i-th one."""
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            found = [e.ids for e in self.tokenizer.encode_batch_fast([words(i) for i in new.tolist()], add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.begins = np.insert(self.begins, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.ids = np.concatenate([self.ids, np.fromiter((i for own in found for i in own), np.int32, int(sizes.sum()))])
            at = np.searchsorted(self.hashes, hashes)
        return at


_vocabulary = lru_cache(maxsize=2)(Vocabulary)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer always begins a new word, whatever surrounds them.

    They are a space or line break after a visible character, a space between a
    non-ASCII and a visible character, an ASCII non-letter after a letter, and
    the character after a single line break.
    """
    starts = np.zeros(len(data) + 1, dtype=bool)
    here, before = data[1:], data[:-1]
    starts[1:-1] = (_VISIBLE[before] & _SPACE[here]) | (_LETTER[before] & (here < 128) & ~_LETTER[here])
    after = data[2:]
    starts[1:-2] |= (before[:-1] >= 128) & (here[:-1] == 32) & _VISIBLE[after]
    starts[2:-1] |= _VISIBLE[data[:-2]] & (data[1:-1] == 10) & _VISIBLE[after]
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


def with_special(starts: np.ndarray, raw: bytes, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
    """``starts`` where each occurrence of a ``special`` token is a word of its own."""
    for token in special:
        at = raw.find(token)
        while at >= 0:
            end = at + len(token)
            # Not where one text ends like the token and the next goes on like it.
            within = np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, end)
            if within:
                around = [at] if end == len(raw) else [at, end]
                starts = np.union1d(starts[(starts <= at) | (starts >= end)], around)
            at = raw.find(token, end if within else at + 1)
    return starts


def encode(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids start and the last one's end.

    Repeated words are encoded once.
    """
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    known = _vocabulary(path)
    raw = data.tobytes()
    starts = with_special(unit_starts(data, offsets), raw, offsets, known.special)
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.multiply.accumulate(np.full(int(lengths.max()), BASE, dtype=np.uint64))
    terms = BYTE_CODES[data]
    terms *= powers[np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)]
    hashes, first, word = np.unique(mix(np.add.reduceat(terms, starts)), return_index=True, return_inverse=True)
    begins, ends = starts[first], starts[first] + lengths[first]
    entry = known.find(hashes, lambda i: raw[begins[i] : ends[i]].decode())[word]
    counts = known.sizes[entry]
    ends = np.cumsum(counts)
    tokens = known.ids[np.arange(ends[-1]) - np.repeat(ends - counts - known.begins[entry], counts)]
    return tokens, np.append(0, ends)[np.searchsorted(starts, offsets)]


def _cut(batches, path, window):
    """One row for each whole window of a document and one for its shorter rest."""
    for batch in slices(batches, 1 << 21):
        ids, offsets = encode(*text_buffer(batch.column("text"), None), path)
        ids = np.insert(ids, offsets[1:], END_ID)
        offsets = offsets + np.arange(len(offsets))
        totals = np.diff(offsets)
        pieces = -(-totals // window)
        row = np.repeat(np.arange(len(totals)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
        length = np.minimum(window, totals[row] - start)
        lists = pa.ListArray.from_arrays(pa.array(np.append(offsets[row] + start, offsets[-1]), pa.int32()), pa.array(ids, pa.int32()))
        columns = [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(totals[row]), lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of the given lengths that fill a window, as rows padded with 0."""
    have = np.zeros(window + 1, dtype=bool)
    have[lengths] = True
    a, b = np.meshgrid(lengths, np.append(0, lengths), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = window - a - b
    fits = (c >= a) & (b <= a) & (c > 0)
    fits[fits] = have[c[fits]]
    return np.stack([c[fits], a[fits], b[fits]], axis=1)


def nonnegative_weights(combos: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used close to the histogram in least squares.

    Multiplicative updates keep every weight non-negative and never raise the error.
    """
    target = histogram.astype(float)
    target[0] = 0.0
    gain = target[combos].sum(axis=1)
    x = np.full(len(combos), target.sum() / max(3 * len(combos), 1))
    for _ in range(steps):
        used = np.bincount(combos.ravel(), np.repeat(x, 3), len(target))
        used[0] = 0.0
        x *= gain / np.maximum(used[combos].sum(axis=1), 1e-12)
    return x


def packing_plan(histogram: np.ndarray, window: int = WINDOW) -> dict[str, np.ndarray]:
    """Where the k-th rest of each length goes.

    Entries hold for runs of ranks within one length, in the order of ``key``
    (length * RANKS + first rank). A run either takes the same ``offset`` in
    consecutive sequences or (``stream``) lies end to end from a position.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    taken, runs, sequence = np.zeros_like(left), [], 0
    combos = combinations(np.flatnonzero(left), window)
    weights = nonnegative_weights(combos, left)
    for k in np.argsort(-weights, kind="stable"):
        own = [n for n in combos[k].tolist() if n]
        times = min(int(np.ceil(weights[k])), *(int(left[n]) // own.count(n) for n in own))
        if times <= 0:
            continue
        offset = 0
        for n in own:
            runs.append((n * RANKS + int(taken[n]), sequence, offset, 0))
            taken[n] += times
            left[n] -= times
            offset += n
        sequence += times
    position = 0
    for n in np.flatnonzero(left)[::-1].tolist():
        runs.append((n * RANKS + int(taken[n]), sequence, position, 1))
        position += n * int(left[n])
    runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return {"key": runs[:, 0], "sequence": runs[:, 1], "offset": runs[:, 2], "stream": runs[:, 3], "sequences": np.int64(sequence - (-position // window))}


def _place(batches, plan, before, window):
    for batch in batches:
        if not batch.num_rows:
            continue
        length, bucket, rank, start = (batch.column(c).to_numpy() for c in ("length", "bucket", "rank", "start"))
        rank = rank + before[length, bucket]
        run = np.searchsorted(plan["key"], length * RANKS + rank, side="right") - 1
        nth = length * RANKS + rank - plan["key"][run]
        streamed = plan["stream"][run] == 1
        position = plan["offset"][run] + np.where(streamed, nth * length, 0)
        sequence = plan["sequence"][run] + np.where(streamed, position // window, nth)
        offset = position % window
        fits = np.minimum(length, window - offset)
        row = np.concatenate([np.arange(len(length)), np.flatnonzero(fits < length)])
        second = np.arange(len(row)) >= len(length)
        skip = np.where(second, fits[row], 0)
        size = np.where(second, length[row] - fits[row], fits[row])
        ids = batch.column("ids")
        flat, base = ids.flatten().to_numpy(), np.cumsum(length) - length
        picked = flat[np.arange(size.sum()) + np.repeat(base[row] + skip - (np.cumsum(size) - size), size)]
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(picked, pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(start[row] + skip), pa.array(size), batch.column("doc_tokens").take(pa.array(row)), lists,
             pa.array(sequence[row] + second), pa.array(np.where(second, 0, offset[row]))],
            ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"],
        )


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Packs every document into sequences of at most ``window`` tokens.

    A document is its token ids and a closing id 0. Returns its pieces:
    doc_id, start (its ids before the piece), length, doc_tokens, ids,
    sequence_id and offset there. Null text counts as empty and packs as the
    closing id alone; rows without a doc_id are left out; a repeated row is
    packed again.
    """
    pieces = materialize(id_and_text(docs).mapInArrow(partial(_cut, path=tokenizer_path, window=window), PIECES), "pieces")
    rests = pieces.where(F.col("length") < window).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    counts = np.zeros((window + 1, BUCKETS), dtype=np.int64)
    for length, bucket, n in rests.groupBy("length", "bucket").count().collect():
        counts[length, bucket] = n
    plan = packing_plan(counts.sum(axis=1), window)
    before = np.cumsum(counts, axis=1) - counts
    own = W.partitionBy("length", "bucket").orderBy("doc_id", "start")
    ranked = rests.withColumn("rank", F.row_number().over(own).cast("long") - 1)
    placed = ranked.mapInArrow(partial(_place, plan=plan, before=before, window=window), PIECES + ", sequence_id long, offset long")
    whole = pieces.where(F.col("length") == window).withColumns(
        {"sequence_id": F.monotonically_increasing_id() + F.lit(int(plan["sequences"])), "offset": F.lit(0).cast("long")}
    )
    return whole.unionByName(placed)


def _digest(batches):
    for batch in batches:
        ids = batch.column("ids")
        raw = ids.flatten().to_numpy().astype("<u4").tobytes()
        ends = np.append(0, np.cumsum(batch.column("length").to_numpy())) * 4
        sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        kept = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long"
    return pack(documents(spark, root), path).mapInArrow(_digest, schema)
