"""Report deliveries read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def delivery_pattern(tables_dir: str, table: str) -> str:
    """Files of ``table`` in the drop folder: ``<table>.parquet`` and any later
    deliveries named ``<table>-<suffix>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{table}*.parquet"


def report_stream(
    spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of ``table`` as they are delivered, oldest files first.

    The schema is merged once from the footers of all delivered files, as streams
    need a fixed one; columns that first arrive later appear after a restart.
    """
    pattern = delivery_pattern(tables_dir, table)
    schema = spark.read.option("mergeSchema", True).parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
