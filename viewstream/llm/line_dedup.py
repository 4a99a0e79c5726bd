"""Lines that many documents repeat, found with sorted runs of line hashes.

Documents come in batches. A batch's line hashes are counted and merged against the
runs written so far: lines already known to be repeated are left out, the others
form a new run. Each run is bucketed and sorted by hash, so merging shuffles the
batch alone. Four runs of a level become one of the next, which keeps their number
small however many batches follow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm.texts import LOWER, UPPER, documents, materialize
from viewstream.session import run_folder
from viewstream.sinks.files import delete_own_folder

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 6
RUNS_PER_LEVEL = 4
SPACE = " \t\n\x0b\x0c\r"
LINE = ["hash", "check"]
RUN_SCHEMA = "hash long, check long, documents long, keeper long"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """The lines of at least 20 characters: doc_id, version, line number n, hash, check and whether it is the document's first such line.

    Blanks around a line and the case of A-Z do not count. ``version`` tells apart
    texts under the same doc_id.
    """
    key = lambda line: F.btrim(line, F.lit(SPACE))
    numbered = F.transform(F.split("text", "\n"), lambda line, n: F.struct(n.alias("n"), key(line).alias("key")))
    long = docs.select("doc_id", "version", F.filter(numbered, lambda x: F.length(x["key"]) >= MIN_CHARS).alias("lines"))

    def hashes(x):
        lowered = ascii_lower(x["key"])
        return F.struct(F.xxhash64(lowered).alias("hash"), F.xxhash64(F.lit("check"), lowered).alias("check"), x["n"].alias("n"))

    ordered = long.select("doc_id", "version", F.sort_array(F.transform("lines", hashes)).alias("lines"))
    before = lambda i: F.get("lines", i - 1)
    first = lambda x, i: (i == 0) | (before(i)["hash"] != x["hash"]) | (before(i)["check"] != x["check"])
    marked = F.transform("lines", lambda x, i: F.struct(x["hash"].alias("hash"), x["check"].alias("check"), x["n"].alias("n"), first(x, i).alias("first")))
    return ordered.select("doc_id", "version", F.explode(marked).alias("line")).select("doc_id", "version", "line.*")


class LineRuns:
    """Sorted runs of line hashes, each with how many documents hold the line and the largest doc_id among them.

    ``levels`` names the tables of every level's runs. Batches may come in any order.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.levels, self.folders = spark, [[]], {}
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.folders[name] = run_folder(self.spark, "line-run")
        rows.write.format("parquet").option("path", self.folders[name]).bucketBy(self.buckets, *LINE).sortBy(*LINE).saveAsTable(name)
        return name

    def _delete(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")
            delete_own_folder(self.spark, self.folders.pop(name))

    def _merged(self, names: list[str]) -> DataFrame:
        # Read as plain files: a union of bucketed tables is taken to be bucketed too, though each of its tasks holds one run.
        rows = self.spark.read.schema(RUN_SCHEMA).parquet(*(self.folders[name] for name in names))
        return rows.groupBy(*LINE).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Adds a batch, one row (hash, check, doc_id) for each document that holds a line."""
        new = lines.groupBy(*LINE).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        for name in sum(self.levels, []):
            known = self.spark.table(name).where(F.col("documents") >= MIN_DOCUMENTS).withColumnRenamed("keeper", "known_keeper").drop("documents")
            # A repeated line adds nothing, unless a larger doc_id takes it over.
            new = new.join(known, [new[c] == known[c] for c in LINE] + [known["known_keeper"] >= new["keeper"]], "left_anti")
        self.levels[0].append(self._write(new))
        for level, names in enumerate(self.levels):
            if len(names) < RUNS_PER_LEVEL:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._merged(names)))
            self.levels[level] = []
            self._delete(names)

    def repeated(self) -> DataFrame:
        """hash, check and keeper (the largest doc_id) of each line that at least three documents hold."""
        return self._merged(sum(self.levels, [])).where(F.col("documents") >= MIN_DOCUMENTS).drop("documents")

    def close(self) -> None:
        """Deletes all runs."""
        self._delete(sum(self.levels, []))
        self.levels = [[]]


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Takes lines that at least three documents hold out of all but the one with the largest doc_id.

    Lines are compared without ASCII white space around them and without regard to
    the case of A-Z; those of fewer than 20 characters stay. Returns doc_id, n_lines,
    n_dropped and kept, the other lines as they were. Null text is one empty line;
    rows without a doc_id are left out; a row given twice counts as two documents
    and comes back twice.
    """
    spark = docs.sparkSession
    texts = docs.where(docs["doc_id"].isNotNull()).select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES))
    folder = run_folder(spark, "lines")
    lines = hashed_lines(texts).withColumn("batch", batch)
    lines.write.partitionBy("batch").parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)
    runs = LineRuns(spark)
    for i in range(BATCHES):
        runs.add(lines.where((F.col("batch") == i) & F.col("first")))
    repeated = materialize(runs.repeated(), "repeated-lines")
    runs.close()
    dropped = materialize(
        lines.join(repeated, LINE).where("doc_id <> keeper").groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("n")).alias("dropped")), "dropped-lines"
    )
    split = texts.join(dropped, ["doc_id", "version"], "left").select("doc_id", "text", "dropped", F.split("text", "\n").alias("lines"))
    gaps = F.zip_with(
        F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array(F.size("lines"))), lambda a, b: F.slice("lines", a + 2, b - a - 1)
    )
    return split.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(gaps), "\n")).alias("kept"),
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to later documents, and the digest of what it keeps."""
    kept = drop_repeated_lines(documents(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
