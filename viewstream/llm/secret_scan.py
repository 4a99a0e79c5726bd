"""Secret scanning over an incremental ledger of text versions.

Each distinct text is addressed by its hash and scanned once for each version of
the rules. What was found is appended to a ledger table, and findings are joined
back to every document that holds the text. A later run over more documents
scans only texts the ledger does not know yet.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.texts import documents, id_and_text
from viewstream.session import run_folder


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when capture ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key runs from its BEGIN line over known header lines and base64, whose lines may be quoted, indented or
# joined by an escaped line break, and takes in the END line if that follows; ordinary text ends it. Repeats are
# possessive, so that Java's matcher does not recurse on long keys.
KEY_LABEL = r"[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
KEY_GAP = r"""(?:\\+[nr]|[\s"'`>#*|,;+])++"""
KEY_LINE_ENDS = r"""(?=["'`,;]*+(?:\s*+(?:\z|-----)|[\r\n]|\\+[nr]))"""
KEY_BODY = (
    rf"(?:{KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\r\n\\]*+)*+"
    rf"(?:{KEY_GAP}[A-Za-z0-9+/]{{16,}}+=*+)*+"
    rf"(?:{KEY_GAP}[A-Za-z0-9+/]++(?:=++|{KEY_LINE_ENDS}))?+(?:{KEY_GAP}=[A-Za-z0-9+/]{{4}}{KEY_LINE_ENDS})?+"
)
PRIVATE_KEY = rf"-----BEGIN {KEY_LABEL}{KEY_BODY}(?:(?:{KEY_GAP})?+-----END {KEY_LABEL})?+"

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private", PRIVATE_KEY),
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
REDACTED = "[redacted]"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where ``rule`` matches, in code points: the matches and the stretches between them, added up."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    start = lambda state, part: state["at"] + F.length(part["gap"])
    end = lambda state, part: start(state, part) + F.length(F.coalesce(part["match"], F.lit("")))
    span = lambda state, part: F.array(F.struct(start(state, part).alias("start"), F.lit(rank).alias("rank"), end(state, part).alias("end"), F.lit(rule.kind).alias("kind")))
    counts = lambda part: F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False))
    nothing = F.array().cast(SPANS)
    found = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        lambda state, part: F.struct(
            end(state, part).alias("at"), F.when(counts(part), F.concat(state["spans"], span(state, part))).otherwise(state["spans"]).alias("spans")
        ),
        lambda state: state["spans"],
    )
    return F.when(text.rlike(rule.pattern), found).otherwise(nothing)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings in ``text``, by start and then in the order of the rules."""
    return F.array_sort(F.concat(*(rule_spans(text, rule, k) for k, rule in enumerate(rules))))


def read_ledger(spark: SparkSession, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    """blob and spans of every text already scanned with these rules; empty for a new ledger."""
    schema = f"blob string, rules string, spans {SPANS}"
    try:
        known = spark.read.schema(schema).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], schema)
    return known.where(F.col("rules") == rules_version(rules)).select("blob", "spans")


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, blob and spans for every document, after bringing the ledger folder up to date.

    Null text counts as empty; rows without a doc_id are left out; a repeated
    row comes back repeated. One run at a time may write to a ledger.
    """
    spark = docs.sparkSession
    versions = id_and_text(docs).withColumn("blob", F.sha2("text", 256))
    unseen = versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(read_ledger(spark, ledger, rules), "blob", "left_anti")
    texts = versions.join(unseen, ["doc_id", "blob"], "left_semi")
    scanned = texts.select("blob", F.lit(rules_version(rules)).alias("rules"), secret_spans(F.col("text"), rules).alias("spans"))
    scanned.dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    found = read_ledger(spark, ledger, rules).where(F.size("spans") > 0)
    return versions.select("doc_id", "blob").join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by a marker."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda state, span: F.when(span["end"] <= state["at"], state).otherwise(
            F.struct(
                span["end"].alias("at"),
                F.when(
                    (span["start"] >= state["at"]) & ((span["start"] > state["at"]) | (state["at"] == 0)),
                    F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(REDACTED))),
                ).otherwise(state["parts"]).alias("parts"),
            )
        ),
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the three common kinds, and where all of them are."""
    found = scan_secrets(documents(spark, root), run_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    common = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_joined(common), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
