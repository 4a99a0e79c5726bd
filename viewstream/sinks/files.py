"""Writing and maintaining the file archives.

Archives are folders of JSON lines (or another file format) partitioned by
``day`` and ``hour``. Event times are written as ``yyyy-MM-dd HH:mm:ss.SSS``
in UTC so they read back equal to the millisecond.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from viewstream.functions.payload import JSON_OPTIONS
from viewstream.operators.checks import enforce_not_null
from viewstream.operators.reconcile import merge_recounts
from viewstream.schemas import COUNT_COLUMNS, COUNT_SCHEMA, PARTITION_KEYS
from viewstream.session import run_folder
from viewstream.sources.archive import read_archive

TARGET_FILE_BYTES = 1_048_576
# Table properties that name the streamed folder, and output, a table shows.
STREAMED_FROM, STREAMED_KIND = "viewstream.streamed_from", "viewstream.kind"
# Bytes of one hour that one task puts in order to number its files.
NUMBERED_BYTES = 256 * TARGET_FILE_BYTES


def _writer(df: DataFrame, fmt: str, max_records_per_file: int | None = None, cluster: bool = True):
    if cluster:
        # Gather each partition's rows before writing, so a partition is
        # written by one task (or a few, when adaptive execution splits an
        # oversized one) instead of by every task that holds some of its rows.
        df = df.hint("rebalance", *PARTITION_KEYS)
    writer = df.write.format(fmt).partitionBy(*PARTITION_KEYS)
    if fmt == "json":
        writer = writer.options(**JSON_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    return writer


def append_partitioned(
    df: DataFrame,
    path: str,
    fmt: str = "json",
    max_records_per_file: int | None = None,
    cluster: bool = True,
    required: Sequence[str] = (),
) -> None:
    """Appends ``df`` under ``day=YYYY-MM-DD/hour=HH`` folders; existing files stay.

    A row with a null ``required`` column fails the write, which then adds no file.
    """
    if required:
        df = enforce_not_null(df, required)
    _writer(df, fmt, max_records_per_file, cluster).mode("append").save(path)


def overwrite_partitions(
    df: DataFrame, path: str, fmt: str = "json", max_records_per_file: int | None = None, cluster: bool = True
) -> None:
    """Writes ``df`` replacing only the partitions it has rows for."""
    _writer(df, fmt, max_records_per_file, cluster).mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def line_bytes(df: DataFrame):
    """Size of a row's JSON line in an archive file."""
    return F.octet_length(F.to_json(F.struct(*[c for c in df.columns if c not in PARTITION_KEYS]), JSON_OPTIONS)) + F.lit(1)


def write_bounded(
    df: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES, fmt: str = "json", overwrite: bool = False
) -> None:
    """Appends ``df`` in files of at most 1.25 times ``target_bytes``, or a single longer row.

    With ``overwrite``, the day and hour partitions that it has rows for are replaced.

    Spark can limit files by rows only, so each row gets a file number from the
    running total of bytes in its hour, and every task writes one file of an hour. A
    row longer than a quarter of the target counts as a whole file of its own.
    Huge hours are numbered in several parts. In a stream, call it per micro-batch:
    every call closes the files it opened.
    """
    size = line_bytes(df)
    sized = df.withColumn("_bytes", F.when(size > target_bytes // 4, target_bytes).otherwise(size).cast("bigint"))
    row = F.xxhash64(*df.columns)

    def largest(*keys) -> int:
        return sized.groupBy(*PARTITION_KEYS, *keys).agg(F.sum("_bytes").alias("n")).agg(F.max("n")).first()[0] or 0

    hour = largest()
    parts = -(-hour // NUMBERED_BYTES) or 1
    part = F.pmod(row, F.lit(parts))
    files = (largest(part) if parts > 1 else hour) // target_bytes + 1
    tasks = max(files * parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = sized.withColumn("_part", part).withColumn("_row", row)
    order = Window.partitionBy(*PARTITION_KEYS, "_part").orderBy(F.desc("_bytes"), "_row").rowsBetween(Window.unboundedPreceding, -1)
    number = F.floor(F.coalesce(F.sum("_bytes").over(order), F.lit(0)) / target_bytes)
    task = F.pmod(F.xxhash64(*PARTITION_KEYS) % tasks + number * parts + F.col("_part"), F.lit(tasks)).cast("int")
    placed = rows.withColumn("_task", task).repartitionById(tasks, F.col("_task"))
    if overwrite:
        overwrite_partitions(placed.select(*df.columns), path, fmt, cluster=False)
    else:
        append_partitioned(placed.select(*df.columns), path, fmt, cluster=False)


def file_report(spark: SparkSession, path: str, schema, fmt: str = "json") -> DataFrame:
    """Rows, data files and largest file size per partition of a written folder.

    File names and sizes come from the scan's hidden ``_metadata`` column, so
    the report is a distributed aggregate, not a listing on the driver.
    """
    df = read_archive(spark, path, schema, fmt)
    return df.groupBy(*PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_metadata.file_path").alias("files"),
        F.max("_metadata.file_size").alias("max_file_bytes"),
    )


def _stored(spark: SparkSession, path: str, schema: StructType, fmt: str, kind: str | None) -> DataFrame:
    if kind is None:
        return read_archive(spark, path, schema, fmt)
    tagged = StructType([StructField("kind", StringType()), *schema.fields])
    return read_archive(spark, path, tagged, fmt).where(F.col("kind") == F.lit(kind)).drop("kind")


def compact(
    spark: SparkSession,
    source: str,
    destination: str,
    schema,
    partitions: Sequence[tuple[str, str]] | None = None,
    fmt: str = "json",
    kind: str | None = None,
) -> None:
    """Rewrites a partitioned folder's small files as few large ones in ``destination``.

    The source is read from its root, so a streaming sink's commit log hides
    partial files. ``rebalance`` on the partition keys gives each partition
    to one task, so it ends as one file, while adaptive execution splits an
    oversized partition into several large files and packs small partitions
    into shared tasks. The write replaces only the partitions it carries, so
    rerunning one partition leaves the others alone. Rows are not changed.
    ``kind`` picks one output of a folder that holds several, as the main
    streaming job writes it.
    """
    df = _stored(spark, source, schema, fmt, kind)
    if partitions:
        wanted = F.lit(False)
        for day, hour in partitions:
            wanted = wanted | ((F.col("day") == F.lit(day)) & (F.col("hour") == F.lit(hour)))
        df = df.where(wanted)
    overwrite_partitions(df, destination, fmt)


def register_partitioned_table(
    spark: SparkSession, name: str, path: str, schema, fmt: str = "json", kind: str | None = None
) -> None:
    """Registers ``path`` as an external table partitioned by day and hour.

    On a folder that a stream has written, the table gets its partitions from the
    sink's commit log; ``kind`` then picks one output, as for ``compact``.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = ""
    if fmt == "json":
        opts = {k: v for k, v in JSON_OPTIONS.items() if k != "ignoreNullFields"}
        options = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in opts.items()) + ")"
    location, properties = path, ""
    if written_by_stream(spark, path):
        # Spark ignores partition keys and their types where it finds a commit log,
        # so the table has an empty folder of its own and only its partitions lie here.
        location = run_folder(spark, "table")
        properties = f" TBLPROPERTIES ('{STREAMED_FROM}' = '{path.rstrip('/')}', '{STREAMED_KIND}' = '{kind or ''}')"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{options} "
        f"PARTITIONED BY ({', '.join(PARTITION_KEYS)}) LOCATION '{location}'{properties}"
    )


def _committed_partitions(spark: SparkSession, path: str, kind: str) -> dict[str, str]:
    """The day and hour folders that a stream has committed files to, by partition specification."""
    found = {}
    for file in spark.read.schema("value string").text(path).inputFiles():
        folder = file.rsplit("/", 1)[0]
        *above, day, hour = folder.split("/")
        if not kind or above[-1] == f"kind={kind}":
            found[f"{day}/{hour}"] = folder
    return found


def publish_partitions(spark: SparkSession, name: str) -> None:
    """Adds every committed partition folder of table ``name`` to the catalog.

    Partitions become visible as soon as their files are committed, without
    waiting for the hour to close; no success marker is needed. For a streamed
    folder they come from its commit log, so no folder is scanned.
    """
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if STREAMED_FROM not in properties:
        spark.catalog.recoverPartitions(name)
        return
    known = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    committed = _committed_partitions(spark, properties[STREAMED_FROM], properties[STREAMED_KIND])
    new = []
    for partition, folder in committed.items():
        if partition not in known:
            keys = ", ".join("{}='{}'".format(*key.split("=", 1)) for key in partition.split("/"))
            new.append(f"PARTITION ({keys}) LOCATION '{folder}'")
    if new:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new)}")
    spark.catalog.refreshTable(name)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a scratch folder that the calling job created earlier in the same run."""
    files, folder = _file_system(spark, path)
    files.delete(folder, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, folder = _file_system(spark, path)
    return files.exists(folder)


def written_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a streaming sink keeps its commit log in ``path``."""
    return folder_exists(spark, f"{path.rstrip('/')}/_spark_metadata")


def merge_count_archive(
    spark: SparkSession, source: str, destination: str, recounts: DataFrame, fmt: str = "json", kind: str | None = None
) -> None:
    """Writes the counts of ``source``, merged with recounts, to a second archive.

    The source stays as it is, so this also works on a folder that a stream
    is still writing; ``kind`` is as for ``compact``.
    """
    stored = _stored(spark, source, COUNT_SCHEMA, fmt, kind)
    overwrite_partitions(merge_recounts(stored, recounts).select(*COUNT_COLUMNS), destination, fmt)


def upsert_count_archive(spark: SparkSession, path: str, recounts: DataFrame, fmt: str = "json") -> list[tuple[str, str]]:
    """Merges recounts into the count archive at ``path``, rewriting only changed partitions.

    The merged table keeps, per ``(postcode, window)``, the recount where there
    is one and else the largest stored count, with keys recomputed from the
    window end. It is staged once in a scratch folder; only the partitions
    holding a row that differs from the stored table are then written from
    there, and those whose rows all moved elsewhere are emptied. A folder that
    a stream has written is refused, since its commit log lists the files this
    would replace: use ``merge_count_archive`` there. Returns the ``(day, hour)``
    partitions rewritten.
    """
    if written_by_stream(spark, path):
        raise ValueError(f"{path} is written by a stream; merge it into a second folder instead")
    stored = read_archive(spark, path, COUNT_SCHEMA, fmt).select(*COUNT_COLUMNS)
    staging = run_folder(spark, "upsert-staging")
    merge_recounts(stored, recounts).select(*COUNT_COLUMNS).write.parquet(staging)
    merged = spark.read.schema(COUNT_SCHEMA).parquet(staging)
    both = stored.withColumn("copies", F.lit(1)).unionByName(merged.withColumn("copies", F.lit(-1)))
    differing = both.groupBy(*COUNT_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    differing.select(*PARTITION_KEYS).distinct().write.parquet(f"{staging}-partitions")
    touched = spark.read.parquet(f"{staging}-partitions")
    overwrite_partitions(merged.join(touched, list(PARTITION_KEYS), "left_semi").select(*COUNT_COLUMNS), path, fmt)
    # The lists of partitions are bounded by the hours that the archive spans.
    emptied = touched.join(merged, list(PARTITION_KEYS), "left_anti").collect()
    clear_partitions(spark, path, [(r["day"], r["hour"]) for r in emptied], fmt, COUNT_SCHEMA)
    rewritten = [(r["day"], r["hour"]) for r in touched.collect()]
    delete_own_folder(spark, staging)
    delete_own_folder(spark, f"{staging}-partitions")
    return rewritten


def clear_partitions(spark: SparkSession, path: str, partitions: list[tuple[str, str]], fmt: str, schema: StructType) -> None:
    """Empties the given day/hour partitions of the archive at ``path``.

    Each is an ``INSERT OVERWRITE`` of one fully named partition with no rows,
    through a temporary external table over the folder; Spark's write replaces
    the partition's files with nothing.
    """
    if not partitions:
        return
    name = f"archive_{uuid.uuid4().hex[:12]}"
    register_partitioned_table(spark, name, path, schema, fmt)
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema if f.name not in PARTITION_KEYS)
    try:
        for day, hour in partitions:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (day = '{day}', hour = '{hour}') "
                f"SELECT {nulls} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def start_bounded_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    max_records_per_file: int,
    interval: str = "1 minute",
    fmt: str = "json",
):
    """Starts a partitioned file sink whose files stay small and young.

    Each micro-batch closes every file it opened, so a trigger ``interval`` of
    at most one minute bounds a file's age as long as a batch ends within it: give
    the source a limit per batch. ``max_records_per_file`` bounds the rows of a file.
    """
    writer = (
        df.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(*PARTITION_KEYS)
        .outputMode("append")
        .trigger(processingTime=interval)
    )
    if fmt == "json":
        writer = writer.options(**JSON_OPTIONS)
    return writer.start()
