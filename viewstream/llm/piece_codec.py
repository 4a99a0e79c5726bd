"""SentencePiece encoding and decoding in numpy.

Distinct words of equal length advance together, and the hashes of their
substrings are looked up among the sorted hashes of the pieces. Two searches
share these lookups. For unigram models a Viterbi search keeps the best way to
reach each character and a pointer back. Byte-pair models define their ids by
the order of merges, which no best path reproduces, so there the best merge of
every word is applied in each step. Characters that no piece holds become byte
pieces.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from viewstream.llm.texts import BASE, documents, id_and_text, mix, slices

SPACE = "▁"
WORD = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
KNOWN_WORDS = 600_000
NO_PIECE = -1e9
LONG_WORD = 1000


def _characters(words: list[str]) -> tuple[np.ndarray, int, int]:
    count, length = len(words), len(words[0])
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(count, length).astype(np.uint64) + np.uint64(1), count, length


class PieceModel:
    """The pieces of a model file, ready to be probed by hash."""

    def __init__(self, path: str, merges: bool = True):
        self.source = source = SentencePieceProcessor(model_file=path)
        self.merges = merges
        self.pieces = [source.id_to_piece(i) for i in range(len(source))]
        self.byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        usable = [i for i in range(len(source)) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.longest = max(len(self.pieces[i]) for i in usable)
        hashes = np.array([self._hash(self.pieces[i]) for i in usable], dtype=np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(usable)[order]
        self.scores = np.array([source.get_score(i) for i in usable])[order]
        self.known: dict[str | None, list[int]] = {}
        raw = {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        raw.update((i, self.pieces[i].replace(SPACE, " ").encode()) for i in usable)
        self.raw = [raw.get(i, b"") for i in range(len(source))]

    @staticmethod
    def _hash(piece: str) -> int:
        value = np.zeros(1, np.uint64)
        for c in piece:
            value = (value + np.uint64(ord(c) + 1)) * BASE
        return int(mix(value)[0])

    def probe(self, running: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each substring hash would stand among the pieces, and whether it is one."""
        keys = mix(running)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def merge(self, words: list[str]) -> list[list[int]]:
        """The ids of words of the same length when the best-scoring neighbours merge until none can."""
        chars, count, length = _characters(words)
        running = np.zeros((count, length + 1), np.uint64)
        powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(length, BASE)))
        for k in range(length):
            running[:, k + 1] = (running[:, k] + chars[:, k]) * BASE
        between = lambda row, a, b: running[row, b] - running[row, a] * powers[b - a]
        cuts, live = np.tile(np.arange(length + 1), (count, 1)), np.arange(count)
        done = np.empty(count, dtype=object)
        while len(live):
            # Finished words are full of cuts at their end, whose empty joins are no pieces.
            at, found = self.probe(between(live[:, None], cuts[:, :-2], cuts[:, 2:]))
            found &= (cuts[:, 1:-1] < cuts[:, 2:])
            scores = np.where(found, self.scores[at], -np.inf)
            pick = scores.argmax(axis=1) if scores.shape[1] else np.zeros(len(live), np.int64)
            able = scores[np.arange(len(live)), pick] > -np.inf if scores.shape[1] else np.zeros(len(live), bool)
            for k in np.flatnonzero(~able).tolist():
                done[live[k]] = np.unique(cuts[k])
            live, cuts, pick = live[able], cuts[able], pick[able]
            place = np.arange(cuts.shape[1] - 1)[None] if len(cuts) else np.zeros((1, 0), np.int64)
            cuts = np.take_along_axis(cuts, place + (place > pick[:, None]), axis=1) if len(cuts) else cuts
        sizes = np.array([len(c) - 1 for c in done])
        row, begins, ends = np.repeat(np.arange(count), sizes), np.concatenate([c[:-1] for c in done]), np.concatenate([c[1:] for c in done])
        at, found = self.probe(between(row, begins, ends))
        out: list[list[int]] = [[] for _ in words]
        for k, a, i in zip(row.tolist(), begins.tolist(), np.where(found, self.ids[at], -1).tolist()):
            out[k].extend([i] if i >= 0 else self.spell(words[k][a]))
        return out

    def spell(self, character: str) -> list[int]:
        return self.byte_ids[list(character.encode())].tolist()

    def best_path(self, words: list[str]) -> list[list[int]]:
        """The ids of words of the same length whose scores have the largest sum."""
        chars, count, length = _characters(words)
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        back = np.zeros((length + 1, count), dtype=np.int64)
        piece = np.full((length + 1, count), -1, dtype=np.int64)
        running = np.zeros((0, count), np.uint64)
        for end in range(1, length + 1):
            # One hash for each substring that ends here, longest first.
            running = (np.vstack([running, np.zeros((1, count), np.uint64)])[-self.longest :] + chars[:, end - 1]) * BASE
            at, found = self.probe(running)
            begins = np.arange(end - len(running), end)
            reach = best[begins] + np.where(found, self.scores[at], -np.inf)
            reach[-1] = np.where(found[-1], reach[-1], best[end - 1] + NO_PIECE)
            pick = reach.argmax(axis=0)
            column = np.arange(count)
            best[end], back[end] = reach[pick, column], begins[pick]
            piece[end] = np.where(found[pick, column], self.ids[at[pick, column]], -1)
        out: list[list[int]] = [[] for _ in words]
        where = np.full(count, length)
        while (live := np.flatnonzero(where > 0)).size:
            for k, end, i in zip(live.tolist(), where[live].tolist(), piece[where[live], live].tolist()):
                out[k].extend([i] if i >= 0 else self.spell(words[k][end - 1])[::-1])
            where[live] = back[where[live], live]
        return [ids[::-1] for ids in out]

    def split(self, text: str) -> list[str | None]:
        """Words that no piece crosses; None stands for the space sign as an ordinary character."""
        words: list[str | None] = []
        for k, part in enumerate(text.split(SPACE)):
            words += ([None] if k else []) + WORD.findall((part if k else " " + part).replace(" ", SPACE))
        return words if text else []

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [self.split(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known[None] = self.spell(SPACE)
        by_length: dict[int, list[str]] = {}
        for w in {w for words in split for w in words if w not in self.known}:
            by_length.setdefault(len(w), []).append(w)
        for length, same in by_length.items():
            if not self.merges:
                found = self.best_path(same)
            elif length <= LONG_WORD:
                found = self.merge(same)
            else:  # after a line break, which is always two pieces of its own
                found = [self.source.encode("\n" + w)[2:] for w in same]
            self.known.update(zip(same, found))
        return [[i for w in words for i in self.known[w]] for words in split]

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.raw[i] for i in ids])[1:].decode(errors="replace")


_model = lru_cache(maxsize=2)(PieceModel)


def _encode(batches, path):
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_model(path).encode(batch.column("text").to_pylist()), pa.list_(pa.int32()))], ["doc_id", "ids"])


def _decode(batches, path):
    for batch in batches:
        texts = [_model(path).decode(ids or []) for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids for every document; decoding gives back the exact text.

    Null and empty texts have no ids; rows without a doc_id are left out.
    """
    return id_and_text(docs).mapInArrow(partial(_encode, path=model_path), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text from doc_id and ids; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, path=model_path), "doc_id long, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_documents(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).withColumn("n_pieces", F.size("ids"))
