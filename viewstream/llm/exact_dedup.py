"""Exact duplicates by composable polynomial fingerprints.

Every text is cut into chunks whose polynomial hashes are computed side by side
and combined by length-shifted arithmetic: ``hash(a + b) = hash(a) * base**len(b) + hash(b)``.
Texts with equal fingerprints are then compared byte for byte, chunk by chunk,
so a colliding fingerprint never merges different texts.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.texts import documents, id_and_text, materialize, slices, text_buffer

CHUNK = 8192
MODULI = (2147483629, 2147483587)
BASE = 1000003
COMPARED_CHUNK = 1 << 16
COPIES_PER_SALT = 64


def chunk_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, modulus: int) -> np.ndarray:
    """Polynomial hash of each chunk ``data[start:end]``; chunks are not empty and follow one another."""
    powers = np.ones(CHUNK, dtype=np.int64)
    for i in range(1, CHUNK):
        powers[i] = powers[i - 1] * BASE % modulus
    left = np.repeat(ends, ends - starts) - 1 - np.arange(len(data))
    return np.add.reduceat((data.astype(np.int64) + 1) * powers[left], starts) % modulus


def combine(hashes: list[int], lengths: list[int], modulus: int) -> int:
    """The hash of a text from the hashes and lengths of its consecutive chunks."""
    total = 0
    for h, n in zip(hashes, lengths):
        total = (total * pow(BASE, n, modulus) + h) % modulus
    return total


def fingerprints(data: np.ndarray, offsets: np.ndarray, modulus: int) -> np.ndarray:
    """One polynomial hash per text, 0 for an empty one."""
    sizes = np.diff(offsets)
    parts = -(-sizes // CHUNK)
    out = np.zeros(len(sizes), dtype=np.int64)
    if not len(data):
        return out
    first = np.cumsum(parts) - parts
    starts = np.repeat(offsets[:-1], parts) + (np.arange(parts.sum()) - np.repeat(first, parts)) * CHUNK
    ends = np.minimum(starts + CHUNK, np.repeat(offsets[1:], parts))
    hashes = chunk_hashes(data, starts, ends, modulus)
    out[parts == 1] = hashes[first[parts == 1]]
    for i in np.flatnonzero(parts > 1):
        own = slice(first[i], first[i] + parts[i])
        out[i] = combine(hashes[own].tolist(), (ends[own] - starts[own]).tolist(), modulus)
    return out


def _fingerprint(batches, moduli):
    for batch in slices(batches):
        data, offsets = text_buffer(batch.column("text"))
        key = np.zeros(len(batch), dtype=np.int64)
        for m in moduli:
            key = key * (1 << 31) + fingerprints(data, offsets, m)
        cuts, raw = offsets.tolist(), data.tobytes()
        digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(key), pa.array(np.diff(offsets)), pa.array(digests)],
            ["doc_id", "fingerprint", "n_bytes", "text_sha256"],
        )


def _chunks(batches):
    for batch in slices(batches):
        data, offsets = text_buffer(batch.column("text"))
        raw = data.tobytes()
        rows, parts, chunks = [], [], []
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            for k, at in enumerate(range(a, max(b, a + 1), COMPARED_CHUNK)):
                rows.append(i)
                parts.append(k)
                chunks.append(raw[at : min(at + COMPARED_CHUNK, b)])
        kept = batch.select(["doc_id", "head", "copies"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(parts, pa.int32()), pa.array(chunks, pa.binary())], ["doc_id", "head", "copies", "part", "chunk"])


def compare_with_heads(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """doc_id and whether its text equals its head's, for candidates (doc_id, head, copies) other than heads.

    Both texts move as chunks, and the head's are repeated once for every few
    dozen copies, so a huge group of copies is compared by many tasks.
    """
    texts = docs.join(candidates, "doc_id").mapInArrow(_chunks, "doc_id long, head long, copies long, part int, chunk binary")
    salts = F.ceil(F.col("copies") / COPIES_PER_SALT).cast("long")
    heads = texts.where("doc_id = head").select("head", "part", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)).alias("salt"), F.col("chunk").alias("head_chunk"))
    copies = texts.where("doc_id <> head").withColumn("salt", F.pmod(F.xxhash64("doc_id"), salts))
    return (
        copies.join(heads.dropDuplicates(["head", "part", "salt"]), ["head", "part", "salt"], "left")
        .select("doc_id", F.coalesce(F.col("chunk") == F.col("head_chunk"), F.lit(False)).alias("same"))
        .groupBy("doc_id")
        .agg(F.min("same").alias("same"))
    )


def exact_duplicates(docs: DataFrame, moduli: tuple[int, ...] = MODULI) -> DataFrame:
    """Groups documents whose texts are equal after lower-casing A-Z.

    Returns doc_id, keep_id (the largest doc_id of the group, which stays),
    group_size, kept and text_sha256 for every input row. Null text equals
    empty text; rows without a doc_id are left out; a row given twice comes
    back twice and counts twice.
    """
    docs = id_and_text(docs)
    prints = materialize(
        docs.mapInArrow(partial(_fingerprint, moduli=moduli), "doc_id long, fingerprint long, n_bytes long, text_sha256 string"), "fingerprints"
    )
    key = ["fingerprint", "n_bytes"]
    rest, settled = prints.select("doc_id", *key), None
    while True:
        # Written first, so that the join below meets plain shuffles, whose large groups Spark can split.
        heads = materialize(rest.groupBy(*key).agg(F.max("doc_id").alias("head"), F.count("*").alias("copies")).where("copies > 1"), "heads")
        grouped = rest.join(heads, key).select("doc_id", "head", "copies").distinct()
        compared = materialize(compare_with_heads(docs, grouped).join(grouped, "doc_id").select("doc_id", "head", "same"), "compared")
        same = compared.where("same").select("doc_id", F.col("head").alias("keep_id"))
        settled = same if settled is None else settled.unionByName(same)
        differing = compared.where("not same").select("doc_id")
        if differing.isEmpty():
            break
        rest = rest.join(differing, "doc_id", "left_semi")
    rows = prints.join(settled, "doc_id", "left").withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
    sizes = materialize(rows.groupBy("keep_id").agg(F.count("*").alias("group_size")).where("group_size > 1"), "sizes")
    return rows.join(sizes, "keep_id", "left").select(
        "doc_id",
        "keep_id",
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each stays."""
    return exact_duplicates(documents(spark, root))
