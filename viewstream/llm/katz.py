"""Language-model scores from a Katz back-off model over words.

Counts of n-grams are discounted by Good-Turing estimates. The mass this frees
is handed to words not seen after the same context, by a back-off weight per
context that makes every distribution sum to one exactly; their probability
comes from the next shorter context, and so on down to single words.

Documents are read once into slices: tables of distinct words, and each token's
place in them. A slice asks for the counts of its distinct n-grams all at once,
as sorted hashes cut into ranges. Each range is counted in one task, which
answers every slice that asked. So a frequent n-gram costs one entry per slice,
not one per document, and no task holds all that follows a frequent word.
Back-off weights are summed up the same way. Counts and weights are tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.texts import BASE, documents, id_and_text, id_remainder, materialize, mix, slices, text_buffer, word_hashes

START, END = 1, 2
DISCOUNTED = 5
TOKENS_PER_SLICE = 1_500_000
KEYS_PER_RANGE = 1 << 21
SPARE_BITS = 20
SLICES = "n_tokens long, ids binary, learn binary, starts binary, words binary, codes binary"
QUESTIONS = "slice long, kind int, part int, keys binary, amounts binary"
ANSWERS = "slice long, kind int, part int, n int, sums binary, owned binary, seen array<double>"


def pack(values: np.ndarray) -> bytes:
    """Eight-byte values, compressed as one plane for each of their bytes; zero planes on top are left out."""
    whole = np.ascontiguousarray(values).view(np.uint64).ravel()
    width = max(1, (int(whole.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(whole.view(np.uint8).reshape(-1, 8).T[:width])
    return np.array([width, len(whole)]).tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, dtype: type = np.uint64) -> np.ndarray:
    width, n = np.frombuffer(data, np.int64, count=2).tolist()
    values = np.zeros((n, 8), np.uint8)
    if n:
        values[:, :width] = np.frombuffer(pa.decompress(data[16:], width * n, codec="zstd"), np.uint8).reshape(width, n).T
    return values.ravel().view(dtype)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}
    names, kinds = zip(*(field.split(" ") for field in schema.split(", ")))
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(list(c), types[t]) for c, t in zip(columns, kinds)], names=list(names))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of documents; each document's words are followed by one end."""
    pieces, size = [], 0
    for batch in slices(batches):
        hashes, first = word_hashes(*text_buffer(batch.column("text")))
        ids, learn = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "learn"))
        pieces.append((np.insert(hashes, first[1:], END), ids, learn, np.diff(first) + 1))
        size += len(pieces[-1][0])
        if size >= TOKENS_PER_SLICE:
            yield from _slice_row(pieces)
            pieces, size = [], 0
    if pieces:
        yield from _slice_row(pieces)


def _slice_row(pieces: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
    tokens, ids, learn, lengths = (np.concatenate(column) for column in zip(*pieces))
    words, codes = np.unique(tokens, return_inverse=True)
    starts = np.append(0, np.cumsum(lengths))
    return _table([(len(codes), pack(ids), pack(learn), pack(starts), pack(words), pack(codes))], SLICES).to_batches()


class Slice:
    """The tokens of a slice, and for each length the distinct n-grams and contexts with every token's place among them.

    Words are told apart by 64-bit hashes. Those of longer n-grams lose their low
    bytes as far as ``bits`` allows.
    """

    def __init__(self, row: dict, order: int, bits: int):
        self.ids, self.starts = unpack(row["ids"], np.int64), unpack(row["starts"], np.int64)
        self.learn = np.repeat(unpack(row["learn"]), np.diff(self.starts)).astype(float)
        words, codes = unpack(row["words"]), unpack(row["codes"], np.int64)
        self.grams, self.contexts = {1: (words, codes)}, {}
        tokens = gram = words[codes]
        kept = np.uint64(2**64 - 256 ** (max(64 - bits, 0) // 8))
        for n in range(2, order + 1):
            context = np.roll(gram, 1)
            context[self.starts[:-1]] = START
            gram = mix(context * BASE + tokens)
            self.contexts[n] = np.unique(context, return_inverse=True)
            self.grams[n] = np.unique(gram & kept, return_inverse=True)


def _ask(slice_id: int, kind: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> Iterator[tuple]:
    """Rows that ask for the sums of ``amounts`` (one row per quantity) over all slices, by ranges of the sorted keys."""
    lows = _lows(parts)
    cuts = np.append(np.searchsorted(keys, lows), len(keys))
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[part], cuts[part + 1])
        yield slice_id, kind, part, pack(np.diff(keys[own], prepend=lows[part])), pack(amounts[:, own].astype(float))


def _lows(parts: int) -> np.ndarray:
    return np.arange(parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)


def add_up(questions: DataFrame, parts: int) -> DataFrame:
    """Answers every question with the sums of its keys over all slices, in the order of its keys.

    Of the slices that add to a key, one owns it, so that distinct keys can be
    counted. ``seen`` tells how many owned keys have a sum of 1 to DISCOUNTED + 1,
    how many there are, and their total.
    """

    def run(asked: pa.Table) -> pa.Table:
        part = asked.column("part")[0].as_py()
        keys = [_lows(parts)[part] + np.cumsum(unpack(k.as_py())) for k in asked.column("keys")]
        amounts = np.concatenate([unpack(a.as_py(), np.float64).reshape(-1, len(k)) for a, k in zip(asked.column("amounts"), keys)], axis=1)
        ends = np.cumsum([len(k) for k in keys]).tolist()
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.stack([np.bincount(place, weights=a) for a in amounts])
        adding = np.flatnonzero(amounts[0] > 0)[::-1]
        owner = np.full(len(distinct), -1)
        owner[place[adding]] = adding
        owned = owner[place] == np.arange(len(place))
        rows = []
        for s, kind, a, b in zip(asked.column("slice").to_pylist(), asked.column("kind").to_pylist(), [0, *ends], ends):
            answer = sums[:, place[a:b]]
            mine = answer[0][owned[a:b]]
            seen = [float((mine == r).sum()) for r in range(1, DISCOUNTED + 2)] + [float(len(mine)), float(mine.sum())]
            rows.append((s, kind, part, b - a, pack(answer), np.packbits(owned[a:b]).tobytes(), seen))
        return _table(rows, ANSWERS)

    return questions.groupBy("kind", "part").applyInArrow(run, ANSWERS)


def _answers(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sums and ownership of all keys of a slice, by kind."""
    found: dict[int, list] = {}
    for r in table.sort_by([("kind", "ascending"), ("part", "ascending")]).to_pylist():
        owned = np.unpackbits(np.frombuffer(r["owned"], np.uint8), count=r["n"]).astype(bool)
        found.setdefault(r["kind"], []).append((unpack(r["sums"], np.float64).reshape(-1, r["n"]), owned))
    return {kind: (np.concatenate([s for s, _ in rows], axis=1), np.concatenate([o for _, o in rows])) for kind, rows in found.items()}


def discounts(seen: list[float]) -> np.ndarray:
    """Good-Turing discounted counts for n-grams seen 0 to ``DISCOUNTED`` times.

    ``seen`` holds how many n-grams occur once, twice and so on. Where too few do
    for a sensible estimate, half a count is taken off.
    """
    rest = (DISCOUNTED + 1) * seen[DISCOUNTED] / max(seen[0], 1)
    left = [0.0]
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * seen[r] / max(r * seen[r - 1], 1) - rest) / (1 - rest) if rest != 1 else 0.0
        left.append(r * factor if 0 < factor < 1 else r - 0.5)
    return np.array(left)


@dataclass(frozen=True)
class KatzModel:
    """What all slices share: discounted counts by n-gram length, training tokens, distinct words, the mass of unknown words."""

    left: dict[int, np.ndarray]
    tokens: float
    types: float
    unknown: float

    @classmethod
    def of(cls, seen: dict[int, list[float]]) -> KatzModel:
        left = {n: discounts(s) for n, s in seen.items()}
        *by_count, types, tokens = seen.get(1, [0.0] * (DISCOUNTED + 3))
        freed = sum((r - left[1][r]) * by_count[r - 1] for r in range(1, DISCOUNTED + 1)) if seen else 0.0
        # One token more than there are, so that unknown words always keep some mass.
        return cls(left, tokens, types, (freed + 1) / (tokens + 1))

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= DISCOUNTED, self.left[n][np.minimum(counts, DISCOUNTED).astype(int)], counts)

    def probabilities(self, text: Slice, answers: dict, order: int) -> np.ndarray:
        """The probability of every token after up to ``order - 1`` words, from that after one word fewer."""
        if order == 1:
            counts = answers[1][0][0][text.grams[1][1]]
            return np.where(counts > 0, self.discounted(1, counts) / (self.tokens + 1), self.unknown)
        shorter = self.probabilities(text, answers, order - 1)
        counts = answers[order][0][0][text.grams[order][1]]
        total, share, covered = answers[-order][0]
        weight = (1 - share / (total + 1)) / (1 - covered)
        context = text.contexts[order][1]
        return np.where(counts > 0, self.discounted(order, counts) / (total + 1)[context], weight[context] * shorter)

    def context_sums(self, text: Slice, answers: dict, order: int) -> np.ndarray:
        """For each context, over the n-grams that this slice owns: their counts, discounted counts and shorter-context probabilities."""
        places, (sums, owned) = text.grams[order][1], answers[order]
        token = np.empty(len(owned), np.int64)
        token[places] = np.arange(len(places))
        token, counts = token[owned], sums[0][owned]
        contexts, context = text.contexts[order]
        amounts = counts, self.discounted(order, counts), self.probabilities(text, answers, order - 1)[token]
        return np.stack([np.bincount(context[token], weights=a, minlength=len(contexts)) for a in amounts])


def score_texts(docs: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """Scores every document by a model of the documents for which ``learn`` holds, from n-grams of up to ``order`` words.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-0.1 unigram) and score (log10
    probability by the back-off model). Null text counts as empty, which is one
    end; rows without a doc_id are left out; rows with the same doc_id are
    scored one by one and added up; an empty table gives no rows.
    """
    marked = id_and_text(docs).withColumn("learn", F.coalesce(learn, F.lit(False)))
    corpus = materialize(marked.mapInArrow(_encode, SLICES).withColumn("slice", F.monotonically_increasing_id()), "word-slices")
    tokens = int(corpus.agg(F.sum("n_tokens")).first()[0] or 0)
    parts = 1 + tokens // KEYS_PER_RANGE
    # With these many bits, fewer than one n-gram in a million shares its hash with another, whatever the table's size.
    bits = tokens.bit_length() + SPARE_BITS

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                text = Slice(row, order, bits)
                for n, (keys, places) in text.grams.items():
                    amounts = np.bincount(places, weights=text.learn, minlength=len(keys))[None]
                    yield from _table(list(_ask(row["slice"], n, keys, amounts, parts)), QUESTIONS).to_batches()

    answers = materialize(add_up(corpus.mapInArrow(count, QUESTIONS), parts), "n-gram-counts")
    seen = answers.groupBy("kind").agg(*(F.sum(F.col("seen")[i]) for i in range(DISCOUNTED + 3))).collect()
    model = KatzModel.of({kind: list(sums) for kind, *sums in seen})

    def with_answers(work, schema):
        return corpus.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(work, schema)

    def weigh(n):
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            row, text = left.to_pylist()[0], Slice(left.to_pylist()[0], n, bits)
            return _table(list(_ask(row["slice"], -n, text.contexts[n][0], model.context_sums(text, _answers(right), n), parts)), QUESTIONS)

        return run

    for n in range(2, order + 1):
        answers = answers.unionByName(materialize(add_up(with_answers(weigh(n), QUESTIONS), parts), "back-off-weights"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        text, found = Slice(left.to_pylist()[0], order, bits), _answers(right)
        counts = found[1][0][0][text.grams[1][1]]
        base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
        own = lambda values: np.add.reduceat(values, text.starts[:-1])
        return pa.table({
            "doc_id": text.ids, "n_tokens": np.diff(text.starts), "n_known": own((counts > 0).astype(np.int64)),
            "base_score": own(base), "score": own(np.log10(model.probabilities(text, found, order))),
        })

    scored = with_answers(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    sums = scored.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(int(model.tokens)).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is, learned from nine tenths of them."""
    held_out = id_remainder("doc_id", 10) == 0
    return score_texts(documents(spark, root), ~held_out).withColumn("held_out", held_out)
