"""Shared text handling: the documents table, Arrow text buffers and hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from viewstream.session import run_folder
from viewstream.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table: doc_id, text and whatever else it carries."""
    return spark.read.parquet(table_path(root, "documents"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """doc_id and text alone; rows without an id are left out, null text counts as empty."""
    return docs.where(docs["doc_id"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text")
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back, which cuts its lineage."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int):
    """crc32 of the id written as text, modulo ``divisor``: a stable split of the documents."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(divisor)


def sample_rows(df: DataFrame, n: int, by: str) -> DataFrame:
    """For each value of ``by`` at most ``n`` rows, those with the smallest hashed doc_id.

    The sample is stable, and spread evenly over the table. Rows are first
    counted by the leading bits of their hash, so that only about ``n`` ids of
    each value are ranked, however many there are; texts are read only for those
    picked. Rows without ``by`` are left out.
    """
    hashed = df.select("doc_id", by, F.xxhash64("doc_id").alias("hash")).withColumn("prefix", F.shiftright("hash", 48))
    before = F.coalesce(F.sum("count").over(W.partitionBy(by).orderBy("prefix").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    needed = hashed.groupBy(by, "prefix").count().withColumn("before", before).where(F.col("before") < n)
    few = hashed.join(needed.groupBy(by).agg(F.max("prefix").alias("last")), by).where("prefix <= last")
    order = W.partitionBy(by).orderBy("hash", "doc_id")
    picked = few.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return df.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi")


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``max_bytes`` of text, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_buffer(column: pa.Array, table: np.ndarray | None = LOWER_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, mapped through ``table``, and where each text starts and the last ends."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return (data if table is None else table[data]), offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE, stem: int = 0) -> tuple[np.ndarray, ...]:
    """A 64-bit hash of every word and, per text, the index of its first word (plus the word count).

    Words are maximal runs of bytes outside ``gaps``; none crosses from one text
    into the next. With ``stem``, the hashes of the words' first ``stem`` bytes follow.
    """
    at = np.flatnonzero(~gaps[data])
    if not len(at):
        empty = np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        return (*empty, empty[0]) if stem else empty
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = np.diff(at) > 1
    first = np.searchsorted(at, offsets[:-1])
    opens[first[first < len(at)]] = True
    begins = np.flatnonzero(opens)
    lengths = np.diff(np.append(begins, len(at)))
    powers = np.multiply.accumulate(np.full(int(lengths.max()), BASE, dtype=np.uint64))
    inside = np.arange(len(at)) - np.repeat(begins, lengths)
    terms = BYTE_CODES[data[at]] * powers[inside]
    found = mix(np.add.reduceat(terms, begins)), np.searchsorted(at[begins], offsets)
    if not stem:
        return found
    terms[inside >= stem] = 0
    return (*found, mix(~np.add.reduceat(terms, begins)))
