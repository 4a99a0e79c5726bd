"""Turns a table of documents into packed training sequences, in five stages.

Every stage reads what the one before kept. Toxic documents go, one copy of each
exact and near duplicate stays, secrets are blanked out, and the rest is
tokenised and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.exact_dedup import exact_duplicates
from viewstream.llm.jaccard_join import near_duplicates
from viewstream.llm.packing import pack
from viewstream.llm.secret_scan import redact, scan_secrets
from viewstream.llm.texts import documents, materialize
from viewstream.llm.toxicity import drop_toxic, learn_toxicity
from viewstream.session import run_folder
from viewstream.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a classifier trained on the labels finds toxic."""
    return drop_toxic(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return docs.join(exact_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of texts that share at least 80% of their five-word shingles."""
    return docs.join(near_duplicates(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by a marker; all documents stay."""
    found = scan_secrets(docs, run_folder(spark, "secret-ledger")).where(F.size("spans") > 0).select("doc_id", "spans").dropDuplicates(["doc_id"])
    joined = docs.join(found, "doc_id", "left")
    spans = found["spans"]
    text = F.when(spans.isNotNull(), redact(docs["text"], spans)).otherwise(docs["text"])
    length = F.when(spans.isNotNull(), F.length(text).cast("long")).otherwise(docs["n_chars"])
    changed = {"text": text, "n_chars": length}
    return joined.select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; what each stage keeps is written before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
