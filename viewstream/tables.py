"""Loading the input tables by name from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from viewstream import schemas

TABLE_SCHEMAS = {
    "view_messages": schemas.MESSAGE_SCHEMA,
    "view_archive": schemas.RAW_SCHEMA,
    "view_counts": schemas.COUNT_SCHEMA,
    "view_draws": schemas.DRAW_SCHEMA,
    "option_lists": schemas.OPTION_LIST_SCHEMA,
    "metric_samples": schemas.METRIC_SAMPLE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``root`` and projects it onto its fixed columns.

    Selecting the declared columns keeps the scan's ReadSchema to what the
    tables promise, whatever else a file carries.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
